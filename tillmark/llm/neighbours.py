"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

Each vector is centred, rotated and quantized to its sign bits. With two scalars, those bits give an
unbiased inner product estimate with a known error for any query. Only vectors whose upper bound
reaches a query's current top scores are reranked exactly. See Gao and Long, "RaBitQ" (2024).

The queries and index are hash-partitioned into bounded blocks, and a task processes one pair of
blocks at a time. Nothing that grows with the data is broadcast or collected, and duplicate rows do
not increase block size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillmark.llm.arrays import binary_array, chunk_slices, joined_bytes, run_starts

CODE_BITS = 256
CONFIDENCE = 3.0
BLOCK_BYTES = 2**25

_CODES_SCHEMA = (
    "vec_id long, vector array<double>, code binary, scale double, spread double"
)
_VALUES_PER_BATCH = 2**20


class Quantizer(NamedTuple):
    """The centroid and random rotation shared by indexed vectors of the same dimension."""

    centres: dict[int, np.ndarray]
    code_bits: int
    seed: int

    def rotation(self, dim: int) -> np.ndarray:
        """Return a row-orthonormal projection into the code space, which may exceed `dim`."""
        num_bits = -(-max(dim, self.code_bits) // 8) * 8
        return np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(num_bits, dim))
        ).Q.T


class Index(NamedTuple):
    """Quantized vector index. Each row of `codes` holds a vector, its bits and the two scalars."""

    codes: DataFrame
    quantizer: Quantizer
    size: int


def build_index(
    embeddings: DataFrame, code_bits: int = CODE_BITS, seed: int = 42
) -> Index:
    """Encode every valid row (`vec_id`, `embedding`) with at least one bit per component.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or contains a
    null or non-finite component. Other columns are ignored.
    """
    vectors_df = _filter_valid_embeddings(embeddings)
    means = (
        vectors_df.select(F.size("vector").alias("length"), F.posexplode("vector"))
        .groupBy("length", "pos")
        .agg(F.avg("col").cast("float").alias("mean"), F.count("*").alias("vectors"))
        .collect()
    )
    centres = {row.length: np.zeros(row.length) for row in means if row.pos == 0}
    for row in means:
        centres[row.length][row.pos] = row.mean
    quantizer = Quantizer(centres, code_bits, seed)
    index_bytes = sum(
        row.vectors * _working_bytes(row.length, code_bits)
        for row in means
        if row.pos == 0
    )
    return Index(
        vectors_df.mapInArrow(partial(_encode, quantizer), _CODES_SCHEMA),
        quantizer,
        index_bytes,
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top `k` matches by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Scores are exact, and ties go to the smaller id. A true neighbour is missed only if its estimate
    is over `confidence` standard errors too low. A query never matches its own id or a vector of
    another dimension, so it may return fewer than `k` rows. Queries are validated as in
    `build_index`. Rows that share an id are deduplicated, keeping the highest score.
    """
    queries = _filter_valid_embeddings(queries)
    query_bytes = (
        queries.agg(F.sum(_working_bytes(F.size("vector"), 0))).first()[0] or 0
    )
    num_code_blocks = index.size // block_bytes + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(
        query_bytes // block_bytes + 1, -(-parallelism // num_code_blocks)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        group_cols = {
            "length": F.size("vector"),
            block_col: F.pmod(F.hash("vec_id"), F.lit(num_blocks)),
            replica_col: F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
        }
        return df.withColumns(group_cols).groupBy("length", "code_block", "query_block")

    grouped_codes = group_by_block_pair(
        index.codes.distinct(),
        "code_block",
        num_code_blocks,
        "query_block",
        num_query_blocks,
    )
    grouped_queries = group_by_block_pair(
        queries.distinct(),
        "query_block",
        num_query_blocks,
        "code_block",
        num_code_blocks,
    )
    quantizer = index.quantizer

    def search_block(code_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(quantizer, code_block, query_block, k, confidence)

    candidates_df = grouped_codes.cogroup(grouped_queries).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def estimate_inner_products(
    quantizer: Quantizer, codes: pa.Table, queries: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, estimated inner products and standard errors for each batch of queries."""
    dim = queries.shape[1]
    rotation = quantizer.rotation(dim)
    centre = quantizer.centres[dim]
    bits = np.unpackbits(joined_bytes(codes["code"].combine_chunks())[0]).reshape(
        len(codes), -1
    )
    signs = bits.astype(np.float32) * 2 - 1
    scale = codes["scale"].to_numpy()
    spread = codes["spread"].to_numpy()
    for batch in chunk_slices(np.full(len(queries), len(codes)), _VALUES_PER_BATCH):
        norms = np.linalg.norm(queries[batch], axis=1, keepdims=True)
        estimates = (
            (queries[batch] / norms @ rotation).astype(np.float32) @ signs.T * scale
        )
        estimates *= norms
        estimates += (queries[batch] @ centre)[:, None]
        yield batch, estimates, norms * spread


def _working_bytes(dim: int | Column, code_bits: int) -> int | Column:
    """Estimate the task memory needed for a vector's id, components and unpacked signs."""
    return 8 + 12 * dim + 4 * code_bits


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _encode(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize vectors, adding the `code`, `scale` and `spread` columns.

    For a rotated residual r with signs s and a unit query q, `scale` * s.q estimates r.q with
    standard error `spread`.
    """
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            rotated = (_to_matrix(rows) - quantizer.centres[dim]) @ quantizer.rotation(
                dim
            )
            num_bits = rotated.shape[1]
            squared_norms = np.square(rotated).sum(axis=1)
            scale = squared_norms / np.maximum(
                np.abs(rotated).sum(axis=1), np.finfo(float).tiny
            )
            spread = np.sqrt(
                np.maximum(0, scale**2 * num_bits - squared_norms) / (num_bits - 1)
            )
            code = binary_array(
                np.packbits(rotated > 0), np.arange(len(rows) + 1) * (num_bits // 8)
            )
            code_cols = [code.cast(pa.binary()), pa.array(scale), pa.array(spread)]
            yield pa.record_batch(
                [*rows.columns, *code_cols],
                names=[*rows.schema.names, "code", "scale", "spread"],
            )


def _search_block(
    quantizer: Quantizer, codes: pa.Table, queries: pa.Table, k: int, confidence: float
) -> pa.Table:
    """Return each query's top `k` matches within one index block."""
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(codes) and len(queries):
        vec_ids = codes["vec_id"].to_numpy()
        vectors = _to_matrix(codes)
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries)
        # Over-fetch to get k distinct ids other than the query's own, if the block has that many.
        num_candidates = min(len(codes), k + 1 + len(codes) - len(np.unique(vec_ids)))
        for batch, estimates, errors in estimate_inner_products(
            quantizer, codes, query_vectors
        ):
            for query_id, query, estimate, error in zip(
                query_ids[batch], query_vectors[batch], estimates, errors
            ):
                rows, scores = _rerank(
                    query, vectors, estimate + confidence * error, num_candidates
                )
                non_self_mask = vec_ids[rows] != query_id
                ids = vec_ids[rows[non_self_mask]]
                candidates.append(
                    _top_k(np.full(len(ids), query_id), ids, scores[non_self_mask], k)
                )
    top_matches = _top_k(*map(np.concatenate, zip(*candidates)), k)
    return pa.table(list(top_matches), names=["query_id", "vec_id", "score"])


def _rerank(
    query: np.ndarray, vectors: np.ndarray, upper_bounds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the top `count` rows, including ties.

    The rows with the highest upper bounds are scored first. Rows whose bound is below the lowest
    of these scores are then pruned, since they cannot be in the top `count`.
    """

    def compute_exact_scores(rows: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this sums every row in the same order, so duplicates tie exactly.
        products = vectors.take(rows, axis=0)
        return np.multiply(products, query, out=products).sum(axis=1)

    shortlist = np.argpartition(upper_bounds, -count)[-count:]
    rows = np.flatnonzero(
        upper_bounds
        >= min(compute_exact_scores(shortlist).min(), upper_bounds[shortlist].min())
    )
    scores = compute_exact_scores(rows)
    top_mask = scores >= np.partition(scores, -count)[-count]
    return rows[top_mask], scores[top_mask]


def _top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top `k` distinct vector ids per query, keeping the highest score for each."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[run_starts(query_ids[order]) | run_starts(vec_ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    rank = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    order = order[rank < k]
    return query_ids[order], vec_ids[order], scores[order]
