"""Exact substring deduplication with enhanced suffix arrays.

Candidate passages are partitioned into shards (`excerpts`), where a stack-based scan of the suffix
array yields the maximal repeats and all their occurrences (`interval_tree`).

A passage that is too frequent for one shard is salted across several. The first occurrences from
each salted shard are then reprocessed in another pass. Each pass leaves only a small fraction of
its input unresolved.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import ConfigurationError
from tillmark.llm.arrays import (
    byte_lengths,
    chunk_slices,
    flatten_struct_lists,
    joined_bytes,
    merge_spans,
    parent_indices_at,
    run_offsets,
    run_starts,
    span_lists,
    rebatch_by_key,
    without_spans,
)
from tillmark.llm.corpus import SPANS_TYPE, document_key, text_bytes, make_text_udf
from tillmark.llm.excerpts import find_candidate_excerpts
from tillmark.llm.interval_tree import IntervalTree
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import (
    coalesce_for_write,
    releasing_shuffles,
    stage,
    stage_with_metrics,
)

MIN_LENGTH = 100
SHARD_BYTES = 2**19

_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
_POSITION_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "start"]
_FINDINGS_SCHEMA = "doc long, variant long, start long, end long, text binary"
_GROUPS_SCHEMA = "repeat_id string, length long, doc long, variant long, start long"
_EXCERPTS_PER_SHARD = 32
_BYTES_PER_ARRAY = 2**17


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all but the first occurrence of each maximal repeat of at least `min_length` bytes.

    Returns each row's `doc_id`, UTF-8 size (`n_bytes`), merged removed `spans` and remaining bytes
    (`kept`). Occurrences are ordered by `doc_id`, then by start offset. They may overlap but never
    cross documents, and a span boundary may split a multi-byte character. The result does not
    depend on `shard_bytes`.

    Null text is treated as empty. Null ids sort last, and documents that share an id are ordered by
    a hash of their text. Rows with the same id and text count as one document, and each gets its
    result. Other columns are ignored, and empty input produces empty output.
    """
    keyed = _with_document_key(documents)
    with releasing_shuffles(documents.sparkSession):
        spans = [
            df
            for _, df in _run_passes(keyed, min_length, shard_bytes, in_context=False)
        ]
    by_document = reduce(DataFrame.union, spans).groupBy(*_DOCUMENT_KEY_COLUMNS)
    doc_spans = by_document.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    remove_udf = make_text_udf(
        _remove_spans, f"struct<n_bytes: bigint, spans: {SPANS_TYPE}, kept: binary>"
    )
    result = remove_udf("text", F.coalesce("spans", F.array())).alias("cut")
    return (
        keyed.join(doc_spans, _DOCUMENT_KEY_COLUMNS, "left")
        .select("doc_id", result)
        .select("doc_id", "cut.*")
    )


def repeat_groups(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `repeat_id`, `length`, `doc_id` and byte `start` for each maximal repeat occurrence.

    `repeat_id` is a digest of the repeated bytes. Two cases exceed a shard and are reported in
    parts that may not be maximal: contiguous repeated text longer than `shard_bytes / 32`, and
    passages whose occurrences fill several shards. Nulls and duplicate rows are handled as in
    `remove_repeats`.
    """
    keyed = _with_document_key(documents)
    with releasing_shuffles(documents.sparkSession):
        passes = [
            shards
            for shards, _ in _run_passes(
                keyed, min_length, shard_bytes, in_context=True
            )
        ]
    groups = (
        shards.mapInArrow(
            partial(_find_shard_repeat_groups, min_length), _GROUPS_SCHEMA
        )
        for shards in passes
    )
    doc_ids = keyed.select("doc_id", *_DOCUMENT_KEY_COLUMNS).distinct()
    occurrences = (
        reduce(DataFrame.union, groups).distinct().join(doc_ids, _DOCUMENT_KEY_COLUMNS)
    )
    return occurrences.select("repeat_id", "length", "doc_id", "start")


def _with_document_key(documents: DataFrame) -> DataFrame:
    keyed = documents.select(
        "doc_id", document_key().alias("key"), text_bytes().alias("text")
    )
    return keyed.select("doc_id", "key.*", "text")


def _run_passes(
    documents: DataFrame, window: int, shard_bytes: int, in_context: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the shards and repeated spans of each pass until no `home` key needs salting.

    Removal needs no context, since the parts of a repeat cover the same bytes as the full repeat.
    """
    if not (
        window > 0
        and max(4 * window, _EXCERPTS_PER_SHARD) <= shard_bytes <= SHARD_BYTES
    ):
        raise ConfigurationError(
            f"shards must be from a few windows to {SHARD_BYTES} bytes long"
        )
    pending = documents.select(
        *_DOCUMENT_KEY_COLUMNS, F.lit(0).cast("long").alias("start"), "text"
    )
    anchor_bytes = max(1, window * 2 // 5)
    excerpt_limit = shard_bytes // _EXCERPTS_PER_SHARD
    # Groups are listed per shard, so in that mode a shard must not resolve another's repeats.
    context_bytes, batch_bytes = (
        (excerpt_limit, 0) if in_context else (0, _BYTES_PER_ARRAY)
    )
    scan = partial(_find_repeated_spans, window, batch_bytes)
    while True:
        excerpts = coalesce_for_write(
            find_candidate_excerpts(
                pending, window, anchor_bytes, excerpt_limit, context_bytes
            )
        )
        size = F.length(F.concat("before", "text", "after"))
        shards = _partition_excerpts(
            stage(excerpts.withColumn("size", size)), shard_bytes, context_bytes > 0
        )
        findings = coalesce_for_write(shards.mapInArrow(scan, _FINDINGS_SCHEMA))
        findings, metrics = stage_with_metrics(findings, undecided=F.count("text"))
        yield shards, findings.filter("text IS NULL").drop("text")
        if not metrics["undecided"]:
            return
        # With full windows as anchors and this excerpt limit, a `home` key has fewer distinct
        # windows than fit in half a shard, so every subsequent pass shrinks its input.
        pending = findings.filter("text IS NOT NULL").drop("end")
        anchor_bytes = window
        excerpt_limit = shard_bytes // (2 * window)
        context_bytes = 0


def _partition_excerpts(
    excerpts: DataFrame, shard_bytes: int, in_context: bool
) -> DataFrame:
    """Partition excerpts by shard, salting skewed keys and deduplicating by document position."""
    num_salts = F.ceil(F.sum("size") / shard_bytes).alias("salts")
    skewed_keys = excerpts.groupBy("home").agg(num_salts).filter("salts > 1")
    if in_context:
        # A salted key may miss a repeat, so the next excerpt must be able to start its own group.
        previous_salts = skewed_keys.toDF("home_before", "salts_before")
        excerpts = lookup_join(
            excerpts,
            previous_salts,
            "home_before",
            spread_by=", ".join(_POSITION_KEY_COLUMNS),
        )
        excerpts = excerpts.withColumn(
            "before", F.expr("if(salts_before IS NULL, before, X'')")
        )
    shard = F.xxhash64("home", F.pmod(F.xxhash64(*_POSITION_KEY_COLUMNS), "salts"))
    return (
        lookup_join(
            excerpts, skewed_keys, "home", spread_by=", ".join(_POSITION_KEY_COLUMNS)
        )
        .select(
            shard.alias("shard"),
            *_POSITION_KEY_COLUMNS,
            "before",
            "text",
            "after",
            "salts",
        )
        .repartition("shard")
        .dropDuplicates(["shard", *_POSITION_KEY_COLUMNS])
        .sortWithinPartitions("shard")
    )


def _rebatch_shards(
    batches: Iterator[pa.RecordBatch], together: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield batches of one shard, or several up to `together` bytes, each in corpus order."""
    for batch in rebatch_by_key(batches, "shard"):
        bounds = run_offsets(batch["shard"].to_numpy())
        sizes = np.add.reduceat(byte_lengths(batch["text"]), bounds[:-1])
        for shard_slice in chunk_slices(sizes, together):
            excerpts = batch[bounds[shard_slice.start] : bounds[shard_slice.stop]]
            yield excerpts.sort_by(
                [(name, "ascending") for name in _POSITION_KEY_COLUMNS]
            )


def _find_repeated_spans(
    window: int, together: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans (null `text`) and unresolved spans of salted shards (with `text`)."""
    for excerpts in _rebatch_shards(batches, together):
        doc, variant, start = (
            excerpts[name].to_numpy() for name in _POSITION_KEY_COLUMNS
        )
        data, offsets = joined_bytes(excerpts["text"])
        positions = (np.cumsum(run_starts(doc) | run_starts(variant)) << 32) + start
        text_idx, offset, length = IntervalTree(
            excerpts["text"], window
        ).later_occurrences(positions)
        match_starts = offsets[text_idx] + offset
        repeated = merge_spans(match_starts, match_starts + length - window + 1)

        is_salted = excerpts["salts"].is_valid().to_numpy(zero_copy_only=False)
        resolved_from = np.where(is_salted, offsets[1:] - window + 1, offsets[:-1])
        resolved_starts, resolved_ends = merge_spans(
            np.concatenate([[0], repeated[0], resolved_from]),
            np.concatenate([[0], repeated[1], offsets[1:]]),
        )
        starts = np.append(repeated[0], resolved_ends[:-1])
        ends = np.append(repeated[1], resolved_starts[1:]) + window - 1
        num_repeated, row = len(repeated[0]), parent_indices_at(offsets, starts)
        unresolved_texts = [
            data[low:high].tobytes()
            for low, high in zip(starts[num_repeated:], ends[num_repeated:])
        ]
        shift = start[row] - offsets[row]
        yield pa.record_batch(
            {
                "doc": doc[row],
                "variant": variant[row],
                "start": starts + shift,
                "end": ends + shift,
                "text": pa.array([None] * num_repeated + unresolved_texts, pa.binary()),
            }
        )


def _find_shard_repeat_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats that start in a shard's own windows. The rest belong to other shards."""
    for excerpts in _rebatch_shards(batches):
        doc, variant, start = (
            excerpts[name].to_numpy() for name in _POSITION_KEY_COLUMNS
        )
        parts = [excerpts[name] for name in ("before", "text", "after")]
        texts = pc.binary_join_element_wise(*parts, pa.scalar(b"", parts[0].type))
        prefix_lengths = byte_lengths(parts[0])
        window_counts = byte_lengths(parts[1]) - window + 1
        tree, (data, offsets) = IntervalTree(texts, window), joined_bytes(texts)
        for length, first, end in tree.maximal_repeats():
            text_idx, offset = tree.occurrences(first, end)
            content = data[offsets[text_idx[0]] + offset[0] :][:length]
            offset -= prefix_lengths[text_idx]
            in_shard = (offset >= 0) & (offset < window_counts[text_idx])
            text_idx = text_idx[in_shard]
            offset = offset[in_shard]
            yield pa.record_batch(
                {
                    "repeat_id": pa.repeat(
                        hashlib.sha256(content).hexdigest(), len(text_idx)
                    ),
                    "length": np.full(len(text_idx), length),
                    "doc": doc[text_idx],
                    "variant": variant[text_idx],
                    "start": start[text_idx] + offset,
                }
            )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's byte length, its merged spans and the bytes left after removing them."""
    row, starts, ends = flatten_struct_lists(spans)
    starts, ends = merge_spans(row << 32 | starts, row << 32 | ends)
    merged = span_lists(starts >> 32, starts % 2**32, ends % 2**32, len(texts))
    result = {
        "n_bytes": byte_lengths(texts),
        "spans": merged,
        "kept": without_spans(texts, merged),
    }
    return pa.record_batch(result).to_struct_array()
