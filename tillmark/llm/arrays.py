"""NumPy and Arrow helpers used within tasks for chunking, word splitting, runs and spans."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent list index at each given position in a flattened list array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `max_size`. Oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(parent_indices_at(offsets, offsets[start] + max_size)))
        yield slice(start, end)
        start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no key is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes (zero-copy) and offsets of `texts`, which must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `joined_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric structs into parent row indices followed by one array per field."""
    row_idx = parent_indices(lengths_to_offsets(lists.value_lengths().to_numpy()))
    return row_idx, *(field.to_numpy() for field in lists.flatten().flatten())


def span_lists(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group spans into one list of (`start`, `end`) per row. Input must be sorted by `row_idx`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)), spans
    )


def without_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove the given non-overlapping spans from each text and return the remaining bytes."""
    data, offsets = joined_bytes(texts)
    row_idx, starts, ends = flatten_struct_lists(spans)
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(
        (offsets[row_idx] + starts).tolist(), (offsets[row_idx] + ends).tolist()
    ):
        keep_mask[start:end] = False
    bytes_removed = np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64)
    return binary_array(
        data[keep_mask], offsets - lengths_to_offsets(bytes_removed)
    ).cast(pa.binary())


class Words(NamedTuple):
    """Flattened words for a batch of texts. Text `t` has `values[first[t]:first[t + 1]]`.

    `starts` and `ends` are byte offsets into the concatenated texts.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, *, lower: bool = False
) -> Words:
    """Split texts into non-empty words on separator bytes, optionally lowercasing A-Z first."""
    data, offsets = joined_bytes(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = binary_array(
        np.frombuffer(content, np.uint8)[in_word], lengths_to_offsets(ends - starts)
    )
    return Words(values, starts, ends, np.searchsorted(starts, offsets))
