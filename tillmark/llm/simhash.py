"""Near-duplicate clustering with SimHash fingerprints and pigeonhole blocking.

When split into blocks, two fingerprints within Hamming distance d differ in at most d blocks.
Fingerprints are therefore bucketed on every combination of all but d blocks, and compared only
within a bucket. See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).

Fingerprints are deduplicated first, so exact duplicates add no comparisons. A bucket leaves few
bits unconstrained, which bounds its size regardless of the data. Buckets that are still large are
split recursively.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.errors import ConfigurationError
from tillmark.llm.arrays import (
    joined_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
    rebatch_by_key,
)
from tillmark.llm.components import connected_components
from tillmark.llm.corpus import document_key, text_bytes, make_text_udf
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# At distance 2 this gives 15 keys of at least 42 bits, enough for a trillion fingerprints.
_SHARED_BLOCKS = 4
_COMPARED_DIRECTLY = 32
_SHINGLES_AT_ONCE = 2**18


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    A shingle is a run of consecutive words, ASCII-lowercased and joined by single spaces. Repeated
    shingles count each time. A text with fewer than `shingle_words` words forms one shingle, and a
    text with no words has fingerprint 0. The text must not be null.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Clusters are connected components in which fingerprints are linked if at most `max_distance`
    bits differ. Null, empty and blank texts have fingerprint 0 and are clustered normally. Each
    duplicate row gets a result. Null ids are clustered too, but `component_id` is null only if the
    cluster has no other id. Other columns are ignored.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    clusters = members.groupBy("root").agg(
        F.min("doc_id").alias("name"), F.count("*").alias("size")
    )
    cluster_ids = stage(clusters.filter("size > 1").drop("size"))
    joined = lookup_join(members, cluster_ids, "root", spread_by="key")
    return joined.select(
        "doc_id", "fingerprint", F.coalesce("name", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
    members = _assign_components(documents, shingle_words, max_distance)
    canonical_keys = (
        members.groupBy("root").agg(F.min("key").alias("key")).select("key.*")
    )
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed.select("key.*", "row").dropDuplicates(canonical_keys.columns)
    return deduplicated.join(canonical_keys, canonical_keys.columns).select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all pairs of distinct fingerprints within `max_distance` as (`node`, `smaller`)."""
    if not 0 <= max_distance <= 8:
        raise ConfigurationError("max_distance must be from 0 to 8 bits")
    blocks = _blocks(np.arange(64), max_distance + _SHARED_BLOCKS)
    masks = [int(sum(shared)) for shared in combinations(blocks, _SHARED_BLOCKS)]
    value = F.col("fingerprint")
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), value.bitwiseAND(mask)) for mask in masks)
    )
    return (
        fingerprints.select(value)
        .distinct()
        .select(F.explode(buckets).alias("bucket"), value)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_pairs_in_buckets, max_distance), "node long, smaller long"
        )
        .distinct()
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus the `root` fingerprint of its cluster."""
    value = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    members = stage(documents.select("doc_id", document_key().alias("key"), value))
    roots = connected_components(find_near_duplicate_pairs(members, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined = lookup_join(members, roots, "fingerprint", spread_by="key")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, lower=True)
    word_bytes, offsets = joined_bytes(words.values)
    normalized = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    word_counts = np.diff(words.first)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_idx = parent_indices(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.first[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.first[text_idx + 1])
    bit_counts = np.zeros((len(texts), 64))
    for chunk_start in range(0, len(text_idx), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        spans = zip(
            offsets[starts[chunk]].tolist(), (offsets[ends[chunk]] - 1).tolist()
        )
        bit_counts += _count_set_bits(
            [normalized[low:high] for low, high in spans], text_idx[chunk], len(texts)
        )
    majority = 2 * bit_counts > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _count_set_bits(shingles: list[bytes], text: np.ndarray, texts: int) -> np.ndarray:
    """For each text and bit position, count the shingle hashes that have that bit set."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    # Counting byte values takes eight passes, whereas counting individual bits would take 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    counts_by_byte = [
        np.bincount(text * 256 + byte, minlength=texts * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.hstack(counts_by_byte)


def _blocks(bit_positions: np.ndarray, count: int) -> list[np.int64]:
    """Split the bit positions evenly into `count` blocks and return a bitmask for each."""
    return [np.sum(1 << block) for block in np.array_split(bit_positions, count)]


def _find_pairs_in_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        values = batch["fingerprint"].to_numpy()
        for left, right in _verified_pairs(buckets, values, max_distance):
            pairs = {
                "node": np.maximum(left, right),
                "smaller": np.minimum(left, right),
            }
            yield pa.record_batch(pairs).filter(left != right)


def _verified_pairs(
    buckets: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within `max_distance` from each sorted bucket. Pairs may be duplicated."""
    bounds = run_offsets(buckets)
    pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values)) - 1
    for large_bucket in np.flatnonzero(
        np.diff(bounds) > max(_COMPARED_DIRECTLY, 2**max_distance)
    ):
        rows = slice(bounds[large_bucket], bounds[large_bucket + 1])
        pair_counts[rows], members = 0, np.unique(values[rows])
        varying_bits = np.bitwise_or.reduce(members ^ members[0])
        for block in _blocks(
            np.flatnonzero(varying_bits >> np.arange(64) & 1), max_distance + 1
        ):
            members = members[np.argsort(members & block)]
            yield from _verified_pairs(members & block, members, max_distance)
    left = np.repeat(values, pair_counts)
    right = values[concat_ranges(np.arange(len(values)) + 1, pair_counts)]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    yield left[is_match], right[is_match]
