"""Hierarchical packing of tokenized documents into sequences of several context sizes.

A single shuffle hash-partitions documents into pools of bounded size, which also mixes sources.
Each pool is tokenized and packed independently (see `tiers`), so token ids are never shuffled and
the result depends only on the documents, not on the input partitioning.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import ConfigurationError
from tillmark.llm.arrays import (
    binary_array,
    byte_lengths,
    chunk_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillmark.llm.corpus import valid_text
from tillmark.llm.tiers import balance_across_devices, pack
from tillmark.llm.tokenizing import Encoder

TIERS = (1024, 2048, 4096)
DEVICES = 8
POOL_BYTES = 2**23

_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier long, step_id long, device long, token_ids binary"
)
_POOLS_PER_TASK = 32
_BYTES_PER_DOCUMENT = 128
_TOKENS_PER_BATCH = 2**18


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    num_devices: int = DEVICES,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and assign every token to exactly one piece.

    Each output row is a piece: `length` tokens from position `start` of a document with
    `doc_tokens` tokens, stored as 32-bit little-endian `token_ids`. It is placed at `offset` in
    `sequence_id`, which has context size `tier` and is assigned to `device` in training step
    `step_id`. Sequence and step ids are unique but not consecutive. All sequences are full, except
    one per pool of about `pool_bytes` of text.

    Null or empty text produces only `end_id`, and invalid UTF-8 is read as U+FFFD. Every row is
    packed, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    tiers = sorted(set(tiers))
    if not tiers or min(tiers[0], num_devices, pool_bytes) < 1:
        raise ConfigurationError("tiers, devices and pool_bytes must be positive")
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts_df = documents.select(
        F.col("doc_id").cast("long"), valid_text().alias("text")
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_DOCUMENT)).first()[0]
        or 0
    )
    num_pools = total_bytes // pool_bytes + 1
    # Assign several pools to each task so they can reuse its cache of tokenized words.
    num_partitions = max(
        min(num_pools, sc.defaultParallelism), -(-num_pools // _POOLS_PER_TASK)
    )
    doc_hash = F.xxhash64("doc_id", "text")
    # Grouping reuses the shuffle and sort order, and splits Arrow batches at pool boundaries.
    # Otherwise a batch holds several pools, in off-heap copies that Spark cannot spill.
    return (
        texts_df.withColumn("pool", F.pmod(doc_hash, F.lit(num_pools)).cast("int"))
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .groupBy("pool")
        .applyInArrow(
            _make_pool_packer(
                tokenizer_broadcast, end_id, tiers, num_devices, pool_bytes
            ),
            _PIECES,
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into training sequences, one per row.

    `token_ids` is padded to `tier` tokens with `pad_id`. `lengths` and `doc_ids` list the pieces in
    order, for masking attention across documents. Each group has at most `tier` tokens.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    group_cols = ["step_id", "device", "sequence_id", "tier"]
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids, (4 * F.col("tier")).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences_df = pieces.groupBy(*group_cols).agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        *group_cols,
        F.col("pieces.length").alias("lengths"),
        F.col("pieces.doc_id").alias("doc_ids"),
        padded_ids.alias("token_ids"),
    )


def _make_pool_packer(
    tokenizer_broadcast: Broadcast,
    end_id: int,
    tiers: list[int],
    num_devices: int,
    pool_bytes: int,
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Return a function that packs one pool, reusing a single encoder within each task."""
    encoder = None

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        nonlocal encoder
        encoder = encoder or Encoder(tokenizer_broadcast.value)
        first_id = key[0].as_py() << 32
        for documents in _rebatch_pools(batches, 2 * pool_bytes):
            ids, offsets = encoder.encode(documents["text"])
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            sequences = pack(np.diff(offsets).tolist(), tiers)
            layout = _build_layout(
                balance_across_devices(sequences, tiers, num_devices), first_id
            )
            yield from _build_piece_batches(documents["doc_id"], ids, offsets, layout)
            first_id += len(sequences)

    return pack_pool


def _rebatch_pools(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a pool's batches, splitting at about `target_bytes` if duplicates make it oversized."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            byte_offsets = total_bytes + lengths_to_offsets(
                byte_lengths(batch["text"]) + _BYTES_PER_DOCUMENT
            )
            total_bytes = byte_offsets[-1]
            for start, end in pairwise(run_offsets(byte_offsets[:-1] // target_bytes)):
                yield byte_offsets[start] // target_bytes, batch[start:end]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in group])


def _build_layout(schedule: Iterator[tuple], first_id: int) -> np.ndarray:
    """Return one row per piece: length, document, start, sequence, offset, tier, step, device."""
    rows = []
    for sequence_id, (step, device, sequence) in enumerate(schedule, first_id):
        offset = 0
        for piece in sequence.pieces:
            rows.append(
                (*piece, sequence_id, offset, sequence.tier, first_id + step, device)
            )
            offset += piece.length
    return np.array(rows, np.int64)


def _build_piece_batches(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, layout: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_slices(layout[:, 0], _TOKENS_PER_BATCH):
        length, doc_index, start, sequence_id, offset, tier, step_id, device = layout[
            batch
        ].T
        tokens = ids[concat_ranges(offsets[doc_index] + start, length)].astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": offsets[doc_index + 1] - offsets[doc_index],
                "sequence_id": sequence_id,
                "offset": offset,
                "tier": tier,
                "step_id": step_id,
                "device": device,
                "token_ids": binary_array(tokens, 4 * lengths_to_offsets(length)).cast(
                    pa.binary()
                ),
            }
        )
