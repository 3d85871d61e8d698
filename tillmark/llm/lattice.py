"""Segmentation lattice for computing word likelihoods and expected subword piece counts.

See Kudo, "Subword regularization" (2018), for the unigram model and its forward-backward pass.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tillmark.errors import ConfigurationError
from tillmark.llm.arrays import (
    chunk_slices,
    joined_bytes,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_offsets,
)

SECTION_BYTES = 256

_BYTES_PER_BATCH = 2**18

Trie = tuple[pd.Index, np.ndarray]


def read_pieces(path: str | os.PathLike) -> list[bytes]:
    """Read the pieces from a byte-level vocabulary file of `<base64 piece> <rank>` lines."""
    lines = Path(path).read_bytes().splitlines()
    pieces = sorted(
        {base64.b64decode(line.split()[0]) for line in lines if line} - {b""}
    )
    if sum(len(piece) == 1 for piece in pieces) < 256:
        raise ConfigurationError(
            f"{path} lacks single bytes, so it cannot spell every text"
        )
    return pieces


def build_trie(pieces: list[bytes]) -> Trie:
    """Return a node index keyed by `256 * parent + byte` (root is -1) and each node's piece id.

    Nodes that do not end a piece have piece id -1.
    """
    nodes: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = -1
        for byte in piece:
            node = nodes.setdefault(256 * node + byte, len(nodes))
        terminal_nodes.append(node)
    piece_by_node = np.full(len(nodes), -1)
    piece_by_node[terminal_nodes] = np.arange(len(pieces))
    return pd.Index(list(nodes)), piece_by_node


class Lattice:
    """Lattice of all segmentations of a batch of non-empty words.

    Words are split into sections so that long words can be vectorized. A *boundary* is the start
    of a section, or the end of a piece that crosses into it from an earlier one. A *link* sums all
    paths from one boundary to another beyond its section. Each segmentation follows exactly one
    chain of links, so the sums are exact for any `section_bytes`. A short word is a single link.
    """

    def __init__(self, words: pa.Array, trie: Trie, section_bytes: int = SECTION_BYTES):
        self._data, offsets = joined_bytes(words)
        self._trie = trie
        num_sections = -(-np.diff(offsets) // section_bytes)
        word = parent_indices(lengths_to_offsets(num_sections))
        depth = concat_ranges(np.zeros_like(num_sections), num_sections)
        section_offsets = np.append(
            offsets[word] + depth * section_bytes, len(self._data)
        )
        boundaries, max_ends = _find_section_boundaries(
            self._data, section_offsets, offsets[word + 1], trie
        )

        section = parent_indices_at(section_offsets, boundaries[:-1])
        self._starts = boundaries[:-1]
        self._cuts = section_offsets[section + 1]
        self._ends = max_ends[section]
        first_target = np.searchsorted(boundaries, self._cuts)
        num_links = np.searchsorted(boundaries, self._ends) - first_target + 1
        self._first_link = lengths_to_offsets(num_links)
        target = concat_ranges(first_target, num_links)
        self._source = parent_indices(self._first_link)
        self._exits = boundaries[target]

        # A word ends at the offset where the next one starts, so it needs a separate final node.
        word = word[section[self._source]]
        depth = depth[section[self._source]]
        self._initial = np.searchsorted(boundaries, offsets[:-1])
        self._final = len(section) + np.arange(len(words))
        self._target = np.where(
            self._exits == offsets[word + 1], self._final[word], target
        )
        by_depth = np.argsort(depth, kind="stable")
        self._levels = np.split(by_depth, run_offsets(depth[by_depth])[1:-1])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations.

        `log_probabilities` has a row per piece, and may have a column per model.
        """
        return self._forward(self._link_sums(log_probabilities))[self._final]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, using `weights` as word frequencies."""
        link_sums = self._link_sums(log_probabilities)
        log_alpha = self._forward(link_sums)
        log_beta = np.full_like(log_alpha, -np.inf)
        log_beta[self._final] = np.log(weights) - log_alpha[self._final]
        for links in reversed(self._levels):
            np.logaddexp.at(
                log_beta,
                self._source[links],
                link_sums[links] + log_beta[self._target[links]],
            )
        log_outside = log_alpha[self._source] + log_beta[self._target]
        counts = np.zeros(len(log_probabilities))
        for links, sublattices, exits in self._stretches():
            counts += sublattices.expected_counts(
                log_probabilities, exits, log_outside[links]
            )
        return counts

    def _forward(self, link_sums: np.ndarray) -> np.ndarray:
        log_alpha = np.full(
            (len(self._starts) + len(self._final), *link_sums.shape[1:]), -np.inf
        )
        log_alpha[self._initial] = 0
        for links in self._levels:
            path_scores = log_alpha[self._source[links]] + link_sums[links]
            np.logaddexp.at(log_alpha, self._target[links], path_scores)
        return log_alpha

    def _link_sums(self, log_probabilities: np.ndarray) -> np.ndarray:
        link_sums = np.empty((len(self._source), *log_probabilities.shape[1:]))
        for links, sublattices, exits in self._stretches():
            link_sums[links] = sublattices.forward(log_probabilities)[exits]
        return link_sums

    def _stretches(self) -> Iterator[tuple[slice, "_Stretches", np.ndarray]]:
        """Yield the links, sublattices and link exit states for each size-limited batch of text."""
        for batch in chunk_slices(self._ends - self._starts, _BYTES_PER_BATCH):
            links = slice(self._first_link[batch.start], self._first_link[batch.stop])
            spans = self._starts[batch], self._cuts[batch], self._ends[batch]
            sublattices = _Stretches(self._data, *spans, self._trie)
            source = self._source[links]
            link_lengths = self._exits[links] - self._starts[source]
            yield links, sublattices, sublattices.first_state[
                source - batch.start
            ] + link_lengths


class _Stretches:
    """Sublattices over byte spans, with a state per offset and an edge per matching piece.

    Only pieces that start before a span's cutoff are included. Edges with the same relative start
    and length form one step across all spans. No two edges in a step share a state, so each step
    is a single vectorized operation.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        cutoffs: np.ndarray,
        ends: np.ndarray,
        trie: Trie,
    ):
        self.first_state = lengths_to_offsets(ends - starts + 1)
        self._steps = []
        span = np.arange(len(starts))
        position = starts
        state = self.first_state[:-1]
        while len(span):
            for row, length, piece in _match_pieces(data, position, ends[span], trie):
                self._steps.append((state[row], length, piece))
            active = np.flatnonzero(position + 1 < cutoffs[span])
            span = span[active]
            position = position[active] + 1
            state = state[active] + 1

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each state's forward log-probability from the start of its span."""
        log_alpha = np.full(
            (self.first_state[-1], *log_probabilities.shape[1:]), -np.inf
        )
        log_alpha[self.first_state[:-1]] = 0
        for state, length, piece in self._steps:
            path_scores = log_alpha.take(state, axis=0) + log_probabilities.take(
                piece, axis=0
            )
            log_alpha[state + length] = _log_add(
                log_alpha.take(state + length, axis=0), path_scores
            )
        return log_alpha

    def expected_counts(
        self, log_probabilities: np.ndarray, exits: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return piece counts, weighting each path by its probability and exit state weight."""
        log_alpha = self.forward(log_probabilities)
        log_beta = np.full_like(log_alpha, -np.inf)
        log_beta[exits] = log_weights
        counts = np.zeros(len(log_probabilities))
        for state, length, piece in reversed(self._steps):
            suffix_scores = log_probabilities[piece] + log_beta[state + length]
            np.add.at(counts, piece, np.exp(log_alpha[state] + suffix_scores))
            log_beta[state] = _log_add(log_beta[state], suffix_scores)
        return counts


def _find_section_boundaries(
    data: np.ndarray, section_offsets: np.ndarray, word_ends: np.ndarray, trie: Trie
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted boundaries (including the end of `data`) and each section's max piece end."""
    sizes = np.diff(section_offsets)
    max_ends = section_offsets[1:].copy()
    boundaries = [section_offsets]
    non_final_sections = np.flatnonzero(max_ends < word_ends)
    for batch in chunk_slices(sizes[non_final_sections], _BYTES_PER_BATCH):
        indices = non_final_sections[batch]
        section = np.repeat(indices, sizes[indices])
        starts = concat_ranges(section_offsets[indices], sizes[indices])
        for row, length, _ in _match_pieces(data, starts, word_ends[section], trie):
            crossing_rows = row[
                starts[row] + length > section_offsets[section[row] + 1]
            ]
            np.maximum.at(
                max_ends, section[crossing_rows], starts[crossing_rows] + length
            )
            boundaries.append(starts[crossing_rows] + length)
    boundaries = np.sort(np.concatenate(boundaries))
    return boundaries[run_offsets(boundaries)[:-1]], max_ends


def _match_pieces(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, trie: Trie
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield (span indices, length, piece ids) for the spans' prefix matches, shortest first."""
    nodes, piece_by_node = trie
    row = np.arange(len(starts))
    node = np.full(len(starts), -1)
    span_lengths = ends - starts
    length = 0
    while len(row):
        node = nodes.get_indexer(256 * node + data[starts[row] + length])
        length += 1
        piece = np.where(node >= 0, piece_by_node[node], -1)
        if len(matched := np.flatnonzero(piece >= 0)):
            yield row[matched], length, piece[matched]
        active = np.flatnonzero((node >= 0) & (span_lengths[row] > length))
        row, node = row[active], node[active]


def _log_add(total: np.ndarray, finite_term: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using SIMD-vectorized NumPy functions."""
    return np.maximum(total, finite_term) + np.log1p(
        np.exp(np.maximum(-np.abs(total - finite_term), -50))
    )
