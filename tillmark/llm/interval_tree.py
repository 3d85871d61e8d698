"""Find maximal repeats in a shard using the LCP intervals of its enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import (
    joined_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from tillmark.llm.suffix_array import compute_lcp_array, sort_suffixes

_BOUNDARY_SENTINEL = 256


class IntervalTree:
    """LCP-interval tree of repeats of at least `min_length` bytes that cross no text boundary.

    Each row is the suffix starting `offset[row]` bytes into text `text[row]`. Texts are
    deduplicated before sorting: every copy gets its own row at offset 0, but the first copy
    represents all of them at later offsets. The texts must therefore be passed in corpus order.
    """

    def __init__(self, texts: pa.Array, min_length: int):
        encoded = texts.dictionary_encode()
        self._kind = encoded.indices.to_numpy()
        self._copies = np.argsort(self._kind, kind="stable")
        self._first_copy = lengths_to_offsets(np.bincount(self._kind))
        dict_idx, offsets, lcp, prev_bytes, suffix_lengths = _enhanced_suffix_array(
            encoded.dictionary, min_length
        )

        row_counts = np.where(offsets == 0, np.diff(self._first_copy)[dict_idx], 1)
        self.text = self._copies[concat_ranges(self._first_copy[dict_idx], row_counts)]
        self.offset = np.repeat(offsets, row_counts)
        self._shared = np.repeat(suffix_lengths, row_counts)
        self._shared[lengths_to_offsets(row_counts)[:-1]] = lcp
        self._before = np.repeat(prev_bytes, row_counts)

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield each maximal repeat as (length, first row, end row), children before parents.

        A stack tracks the open intervals. When one closes, its string is right-maximal; it is also
        left-maximal if its occurrences are not all preceded by the same byte.
        """
        left_changes = np.cumsum(_left_differs(self._before)).tolist()
        stack = [(0, 0)]
        for last, lcp in enumerate([*self._shared[1:].tolist(), 0]):
            first = last
            while stack[-1][0] > lcp:
                length, first = stack.pop()
                if left_changes[last] > left_changes[first]:
                    yield length, first, last + 1
            if stack[-1][0] < lcp:
                stack.append((lcp, first))

    def occurrences(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset of each occurrence of the repeat in rows [first, end)."""
        text_idx = self.text[first:end]
        offsets = self.offset[first:end]
        dict_idx = self._kind[text_idx]
        is_interior = offsets > 0
        starts = self._first_copy[dict_idx[is_interior]]
        ends = self._first_copy[dict_idx[is_interior] + 1]
        return (
            np.append(
                text_idx[~is_interior],
                self._copies[concat_ranges(starts, ends - starts)],
            ),
            np.append(
                offsets[~is_interior], np.repeat(offsets[is_interior], ends - starts)
            ),
        )

    def later_occurrences(
        self, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, offset and length of all but the first occurrence of each repeat.

        `text_starts` holds each text's position in the corpus. Only the longest repeat starting at
        each position is returned, which keeps the result linear in the size of the shard.
        """
        positions = (text_starts[self.text] + self.offset).tolist()
        lengths = [0] * len(positions)
        pending_rows: list[int] = []
        next_row = 0
        for length, first, end in self.maximal_repeats():
            pending_rows.extend(range(next_row, end))
            next_row = end
            start_idx = bisect_left(pending_rows, first)
            rows = pending_rows[start_idx:]
            earliest_row = min(rows, key=positions.__getitem__)
            for row in rows:
                if positions[row] > positions[earliest_row]:
                    lengths[row] = length
            pending_rows[start_idx:] = [earliest_row]
        lengths = np.array(lengths, np.int64)
        duplicate_rows = np.flatnonzero(lengths)
        return (
            self.text[duplicate_rows],
            self.offset[duplicate_rows],
            lengths[duplicate_rows],
        )


def _enhanced_suffix_array(texts: pa.Array, min_length: int) -> tuple[np.ndarray, ...]:
    """Return each suffix's text index, offset, LCP with the prior row, preceding byte and length.

    Subtrees whose suffixes share a preceding byte contain no maximal repeat and are pruned.
    """
    data, offsets = joined_bytes(texts)
    symbols = np.insert(data.astype(np.int16), offsets[1:], _BOUNDARY_SENTINEL)
    offsets = offsets + np.arange(len(offsets))
    suffix_array = sort_suffixes(symbols)
    text_idx = parent_indices(offsets)[suffix_array]
    suffix_lengths = offsets[text_idx + 1] - 1 - suffix_array
    lcp = np.minimum(compute_lcp_array(symbols, suffix_array), suffix_lengths)
    lcp[lcp < min_length] = 0
    prev_bytes = symbols[suffix_array - 1]

    subtree_idx = np.cumsum(lcp == 0)
    is_left_diverse = np.zeros(len(suffix_array) + 1, bool)
    is_left_diverse[
        subtree_idx[
            (prev_bytes == _BOUNDARY_SENTINEL) | (_left_differs(prev_bytes) & (lcp > 0))
        ]
    ] = True
    rows = np.flatnonzero(is_left_diverse[subtree_idx] & (suffix_lengths >= min_length))
    return (
        text_idx[rows],
        suffix_array[rows] - offsets[text_idx[rows]],
        lcp[rows],
        prev_bytes[rows],
        suffix_lengths[rows],
    )


def _left_differs(prev_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose match with the previous row cannot be extended to the left."""
    return run_starts(prev_bytes) | (prev_bytes == _BOUNDARY_SENTINEL)
