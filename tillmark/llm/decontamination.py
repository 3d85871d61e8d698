"""Detect benchmark contamination in training text using an FM-index per corpus shard.

Documents are indexed within their partitions, so the corpus is never shuffled. The benchmark is
measured and broadcast in blocks of bounded size; each additional block costs one more pass.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    flatten_struct_lists,
    joined_bytes,
    merge_spans,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_offsets,
    span_lists,
    split_words,
    without_spans,
)
from tillmark.llm.corpus import SPANS_TYPE, text_bytes, make_text_udf
from tillmark.llm.fm_index import FmIndex
from tillmark.sources.scratch import stage

WINDOW_WORDS = 10
SHARD_WORDS = 2**19
BENCHMARK_BLOCK_BYTES = 2**24

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OVERLAP_TYPE = f"struct<n_words: bigint, n_hit: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"
_DOCUMENT_END, _FIRST_WORD = 1, 2
_BYTES_PER_WORD = 4


def find_overlap(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Compute each document's n-gram overlap with the benchmark items (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Each row has
    `doc_id`, `n_words`, `n_hit` (words covered by a matching window), the merged byte `spans`
    of those words, the sorted `item_ids` as strings, and `kept_text` with the spans removed.

    Null and empty texts have no words, in either input. Items that share an id count once, and a
    null id becomes the empty string. Document rows are searched independently, regardless of id.
    Other columns are ignored. An empty benchmark matches nothing. See `_annotate_overlap` for the
    options.
    """
    annotated_df = _annotate_overlap(
        documents.select("doc_id", "text"), benchmark, **options
    )
    kept_text = make_text_udf(without_spans, "binary")(
        text_bytes("row.text"), "overlap.spans"
    )
    return annotated_df.select(
        "row.doc_id", "overlap.*", kept_text.cast("string").alias("kept_text")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows for which `find_overlap` finds no match, with all columns unchanged."""
    return (
        _annotate_overlap(documents, benchmark, **options)
        .filter("overlap.n_hit = 0")
        .select("row.*")
    )


def _annotate_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each input `row` with its `overlap`. Shard and block sizes don't affect the result."""
    empty_overlap = F.struct(F.lit(0), F.lit(0), F.array(), F.array()).cast(
        _OVERLAP_TYPE
    )
    annotated_df = documents.select(
        F.struct("*").alias("row"), empty_overlap.alias("overlap")
    )
    for block_idx, items in enumerate(_blocks(benchmark, block_bytes)):
        phrases = documents.sparkSession.sparkContext.broadcast(
            _build_phrase_block(items, window_words)
        )
        search = partial(_add_overlap, phrases, shard_words)
        overlap_udf = make_text_udf(
            search, _OVERLAP_TYPE, shard_words * _BYTES_PER_WORD
        )
        previous_df = stage(annotated_df) if block_idx else annotated_df
        annotated_df = previous_df.withColumn(
            "overlap", overlap_udf(text_bytes("row.text"), "overlap")
        )
    return annotated_df


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into one or more blocks of about `block_bytes`."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("item_id") + F.length("text"))).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_idx in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()


def _build_phrase_block(items: pa.Table, window_words: int) -> dict:
    """Dictionary-encode the items as one sequence of `words` and compute the window positions."""
    words = split_words(items["text"].combine_chunks(), _SEPARATORS, lower=True)
    encoded = words.values.dictionary_encode()
    word_counts = np.diff(words.first)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    item_idx = parent_indices(lengths_to_offsets(window_counts))
    return {
        "item_ids": items["item_id"].to_numpy(),
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "item": item_idx,
        "start": concat_ranges(words.first[:-1], window_counts),
        "length": np.minimum(word_counts, window_words)[item_idx],
    }


def _add_overlap(
    phrases: Broadcast, shard_words: int, texts: pa.Array, so_far: pa.StructArray
) -> pa.StructArray:
    """Index a batch of documents, search for one block's windows, and merge with earlier matches."""
    block = phrases.value
    offsets = joined_bytes(texts)[1]
    words = split_words(texts, _SEPARATORS, lower=True)
    encoded = words.values.dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.first[1:], _DOCUMENT_END
    )
    symbol_offsets = words.first + np.arange(len(words.first))
    vocabulary_map = pc.index_in(block["vocabulary"], encoded.dictionary).fill_null(
        -_FIRST_WORD
    )
    query_symbols = (vocabulary_map.to_numpy() + _FIRST_WORD)[block["words"]]

    row_idx, byte_starts, byte_ends = flatten_struct_lists(so_far.field("spans"))
    starts = np.searchsorted(words.starts, offsets[row_idx] + byte_starts) + row_idx
    ends = np.searchsorted(words.ends, offsets[row_idx] + byte_ends) + row_idx + 1
    item_ids = [set(ids) for ids in so_far.field("item_ids").to_pylist()]

    # Shards overlap by a window so that matches crossing a shard boundary are not missed.
    shard_length = shard_words + block["length"].max(initial=1) - 1
    for shard_start in range(0, len(symbols), shard_words):
        index = FmIndex(symbols[shard_start : shard_start + shard_length])
        phrase_idx, positions, lengths, items_by_phrase = _find_occurrences(
            index, query_symbols, block
        )
        positions += shard_start
        starts, ends = merge_spans(
            np.append(starts, positions), np.append(ends, positions + lengths)
        )
        for packed_key in np.unique(
            parent_indices_at(symbol_offsets, positions) << 32 | phrase_idx
        ).tolist():
            item_ids[packed_key >> 32] |= items_by_phrase[packed_key % 2**32]

    row_idx = parent_indices_at(symbol_offsets, starts)
    bounds = (
        words.starts[starts - row_idx] - offsets[row_idx],
        words.ends[ends - row_idx - 1] - offsets[row_idx],
    )
    overlap = {
        "n_words": np.diff(words.first),
        "n_hit": np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64),
        "spans": span_lists(row_idx, *bounds, len(texts)),
        "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    }
    return pa.record_batch(overlap).to_struct_array()


def _find_occurrences(
    index: FmIndex, symbols: np.ndarray, block: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[str]]]:
    """Return the phrase index, position and length of every match, and the item ids per phrase.

    Identical windows are deduplicated into one phrase, which is located once.
    """
    first_rows, match_counts = index.search(symbols, block["start"], block["length"])
    matched = np.flatnonzero(match_counts)
    phrase_keys = first_rows[matched] << 32 | block["length"][matched]
    matched = matched[np.argsort(phrase_keys)]
    group_offsets = run_offsets(np.sort(phrase_keys))
    item_ids = block["item_ids"][block["item"][matched]]
    items_by_phrase = [
        set(item_ids[start:end]) for start, end in pairwise(group_offsets)
    ]

    distinct_windows = matched[group_offsets[:-1]]
    phrase_idx = parent_indices(lengths_to_offsets(match_counts[distinct_windows]))
    positions = index.locate(
        concat_ranges(first_rows[distinct_windows], match_counts[distinct_windows])
    )
    return (
        phrase_idx,
        positions,
        block["length"][distinct_windows][phrase_idx],
        items_by_phrase,
    )
