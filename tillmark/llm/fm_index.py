"""FM-index for one shard, using wavelet-tree backward search and a sampled suffix array.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The tree
layout follows Claude and Navarro, "The wavelet matrix" (2012).
"""

import numpy as np

from tillmark.llm.arrays import lengths_to_offsets
from tillmark.llm.suffix_array import sort_suffixes

SAMPLE_RATE = 16


class BitVector:
    """Packed bit vector with a precomputed rank at the start of every 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._ones[word_idx] + np.bitwise_count(
            self._words[word_idx] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A sequence stored as one bit vector per level. The leaves hold the symbols in sorted order."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position.

        `symbols` defaults to the symbols at `positions`.
        """
        for level, bits in enumerate(self._levels):
            is_set = bits[positions] if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """Phrase index over positive symbols. Stores neither the input nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = sort_suffixes(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size, self._largest = len(text), text.max()
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase `symbols[start : start + length]`.

        The backward search is vectorized across all phrases.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.flatnonzero(lengths)
        matched_length = 0
        while len(active):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            low[active] = self._preceding.sorted_rank(low[active], symbol) * in_alphabet
            high[active] = (
                self._preceding.sorted_rank(high[active], symbol) * in_alphabet
            )
            active = active[
                (low[active] < high[active]) & (lengths[active] > matched_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by LF-mapping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
