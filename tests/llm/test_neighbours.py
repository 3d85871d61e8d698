import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import samples
from tillmark.llm import neighbours, queries


def embeddings(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return samples.with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def nearest_by_brute_force(
    vectors: np.ndarray, k: int
) -> dict[tuple[int, int, int], float]:
    top_k = {}
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        ranked = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        top_k |= {
            (query_id, rank, vec_id): scores[vec_id]
            for rank, vec_id in enumerate(ranked[:k], 1)
        }
    return top_k


def test_nearest_neighbours_has_high_recall_and_exact_scores(spark, small_data):
    table = pq.read_table(f"{small_data}/embeddings.parquet").sort_by("vec_id")
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in nearest_by_brute_force(vectors, 20)
    }
    actual = queries.nearest_neighbours(spark, small_data).collect()
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.99 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )


def test_search_is_exact_with_small_blocks_duplicates_and_skewed_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (3 + rng.normal(size=(600, 24)) * rng.lognormal(size=(600, 1))).astype(
        "f4"
    )
    vectors[::3] = 4 * vectors[1]
    df = embeddings(spark, range(600), list(vectors))
    index = neighbours.build_index(df)
    result_df = neighbours.search(
        index, df.filter("vec_id % 20 = 0"), 5, 4.0, block_bytes=8_000
    )
    assert {
        row[:3]: row.score for row in result_df.collect()
    } == nearest_by_brute_force(vectors, 5)


def test_estimates_are_unbiased_with_calibrated_errors(spark):
    vectors = (1 + np.random.default_rng(2).normal(size=(2000, 64))).astype("f4")
    index = neighbours.build_index(embeddings(spark, range(2000), list(vectors)))
    codes = index.codes.toArrow().sort_by("vec_id")
    query_vectors = vectors[:50].astype(float) - 1
    assert {len(code) for code in codes["code"].to_pylist()} == {
        neighbours.CODE_BITS // 8
    }
    ((_, estimates, errors),) = neighbours.estimate_inner_products(
        index.quantizer, codes, query_vectors
    )
    exact = query_vectors @ vectors.T
    z_scores = (estimates - exact) / errors
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.1
    assert (estimates + 3 * errors >= np.sort(exact)[:, [-20]]).mean() < 0.15


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    valid = {
        0: [1.0, 0.0],
        1: [2.0, 5.0],
        2: [2.0, -1.0],
        3: [-(2.0**100), 0.0],
        4: [1.0] * 3,
    }
    ids = [*valid, 1, 1, None, *range(10, 16)]
    df = embeddings(
        spark, ids, [*valid.values(), [2.0, 5.0], [1.5, 0.0], [9.0, 9.0], *invalid]
    )
    queries_df = df.filter("vec_id NOT IN (1, 2, 3)")
    result_df = neighbours.search(neighbours.build_index(df), queries_df, 20)
    assert sorted(samples.row_multiset(result_df).elements()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -(2.0**100)),
    ]


def test_empty_tables(spark):
    empty_df = embeddings(spark, [], [])
    single_row_df = embeddings(spark, [1], [[1.0]])
    assert neighbours.search(
        neighbours.build_index(empty_df), single_row_df, 3
    ).isEmpty()
    assert neighbours.search(
        neighbours.build_index(single_row_df), empty_df, 3
    ).isEmpty()
