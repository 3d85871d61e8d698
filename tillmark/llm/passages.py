"""Split texts into passages and extract a compact, language-agnostic feature vector for each."""

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import (
    joined_bytes,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_starts,
    split_words,
)

PASSAGE_BYTES = 512

# Bytes not listed here, including a-z and all non-ASCII bytes, belong to class 0.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_LENGTHS = np.array([1, 2, 3, 4, 6, 9, 13, 20, 40])
_WORD_BUCKETS = 64
_NGRAM_SIZES = (1, 2, 3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2 + len(_WORD_LENGTHS) + _WORD_BUCKETS + len(_NGRAM_SIZES)
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offset of each text.

    Each text is split evenly into passages of at most `PASSAGE_BYTES`; an empty text produces one
    empty passage. The features are normalized histograms of byte-class bigrams, word lengths and
    hashed words, plus the fraction of word n-grams (n = 1 to 3) repeated within the passage.
    """
    data, offsets = joined_bytes(texts)
    sizes = np.diff(offsets)
    passage_counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_ids = parent_indices(lengths_to_offsets(passage_counts))
    starts = (
        offsets[text_ids]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * sizes[text_ids]
        // passage_counts[text_ids]
    )
    bounds = np.append(starts, len(data))

    def compute_histograms(
        passage_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + bins, minlength=len(starts) * num_bins
        )
        counts = counts.reshape(-1, num_bins)
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    words = split_words(texts, lower=True)
    passage_ids = parent_indices(np.searchsorted(words.starts, bounds))
    hashes = _word_hashes(words.values)
    length_bins = parent_indices_at(_WORD_LENGTHS, words.ends - words.starts)
    buckets = (hashes >> np.uint64(32)).astype(np.int64) % _WORD_BUCKETS
    # The square root keeps common byte classes and word lengths from dominating rare ones.
    features = [
        np.sqrt(
            compute_histograms(
                parent_indices(bounds),
                _byte_class_bigrams(data, offsets),
                _NUM_BYTE_CLASSES**2,
            )
        ),
        np.sqrt(compute_histograms(passage_ids, length_bins, len(_WORD_LENGTHS))),
        compute_histograms(passage_ids, buckets, _WORD_BUCKETS),
        *(
            _repeated_ngram_fraction(passage_ids, hashes, n, len(starts))
            for n in _NGRAM_SIZES
        ),
    ]
    return np.column_stack(features).astype(np.float32), lengths_to_offsets(
        passage_counts
    )


def _byte_class_bigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the class bigram id ending at each byte, treating texts as preceded by a space."""
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(members)] = class_id
    classes = np.frombuffer(data.tobytes().translate(class_lookup.tobytes()), np.uint8)
    previous_classes = np.insert(classes, 0, 0)
    previous_classes[offsets] = class_lookup[ord(" ")]
    return previous_classes[:-1] * _NUM_BYTE_CLASSES + classes


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word using its length and its first and last eight bytes."""
    data, offsets = joined_bytes(words)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    excess_bits = (8 * np.maximum(0, 8 - lengths)).astype(np.uint64)
    prefix = byte_windows[offsets[:-1]] << excess_bits >> excess_bits
    suffix = (
        byte_windows[np.maximum(offsets[:-1], offsets[1:] - 8)]
        << excess_bits
        >> excess_bits
    )
    return _mix_hash(_mix_hash(prefix + lengths.astype(np.uint64)) + suffix)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(31)) * _HASH_MULTIPLIER


def _repeated_ngram_fraction(
    passage_ids: np.ndarray, hashes: np.ndarray, n: int, num_passages: int
) -> np.ndarray:
    """Return the fraction of word n-grams in each passage that duplicate an earlier one."""
    ngrams = hashes
    for _ in range(n - 1):
        ngrams = _mix_hash(
            _mix_hash(ngrams[:-1]) + hashes[len(hashes) - len(ngrams) + 1 :]
        )
    in_same_passage = passage_ids[: len(ngrams)] == passage_ids[n - 1 :]
    keys = passage_ids[: len(ngrams)] << 32 | (ngrams >> np.uint64(32)).astype(np.int64)
    keys = np.sort(keys[in_same_passage])
    duplicate_counts = np.bincount(keys >> 32, ~run_starts(keys), num_passages)
    return duplicate_counts / np.maximum(
        1, np.bincount(keys >> 32, minlength=num_passages)
    )
