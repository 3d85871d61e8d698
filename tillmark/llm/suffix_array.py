"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillmark.llm.arrays import run_starts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative `symbols`: start offsets in sorted suffix order.

    Uses prefix doubling: each pass sorts only the tied suffixes, on a prefix twice as long.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols, not {size}")
    bits = size.bit_length()
    keys, prefix_length = _pack_prefix_keys(symbols, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & (1 << bits) - 1
        is_run_start = run_starts(keys >> bits)
        ranks = np.maximum.accumulate(rows * is_run_start) + 1
        rank[suffixes] = ranks
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[tied] << bits | rank[suffixes + prefix_length]
        prefix_length *= 2
    suffix_array[rank[:size] - 1] = np.arange(size)
    return suffix_array


def compute_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` with its predecessor.

    If two adjacent suffixes are preceded by the same symbol, the LCP is one less than that of the
    suffix starting at that symbol, so only the remaining pairs are compared directly.
    """
    size = len(symbols)
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    preceding = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(
        (preceding[1:] != preceding[:-1]) | (current == 0) | (previous == 0)
    )
    starts = current[irreducible]
    match_ends = np.arange(size)
    match_ends[starts] += _match_lengths(symbols, starts, previous[irreducible])
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _pack_prefix_keys(symbols: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as much of each suffix as fits in `key_bits`. Return the keys and the prefix length."""
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = key_bits // symbol_bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(symbols)]
    return keys, prefix_length


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return LCP lengths for pairs of distinct suffixes, doubling the window until a mismatch."""
    width = 16
    signed_dtype = np.promote_types(symbols.dtype, np.int8)
    padded = np.append(symbols, np.full(len(symbols) + width, -1, signed_dtype))
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        windows = sliding_window_view(padded, width)
        mismatches = windows[left] != windows[right]
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(all_equal, width, first_mismatch)
        active = active[all_equal]
        left = left[all_equal] + width
        right = right[all_equal] + width
        width *= 2
    return lengths
