import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm import samples
from tillmark.errors import ConfigurationError
from tillmark.llm import queries, sharding
from tillmark.llm.sharding import assign_shards, ring_nodes, write_shards


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_shard_assignment_matches_sequential_hash_ring_probing(spark):
    keys = spark.range(1003).withColumn("at", F.xxhash64("id"))
    nodes = sorted(ring_nodes(spark, 5, virtual_nodes=3).collect())
    remaining_capacity = [201, 201, 201, 200, 200]
    expected = {}
    unassigned, hops = sorted(keys.collect(), key=lambda key: key.at), 0
    while unassigned:
        for key in unassigned:
            shard = nodes[(bisect_left(nodes, (key.at,)) + hops) % len(nodes)].shard
            if remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                expected[key.id] = shard, hops
        unassigned, hops = [
            key for key in unassigned if key.id not in expected
        ], hops + 1
    assignments = assign_shards(keys, ["id"], 5, virtual_nodes=3, grid_bits=3).collect()
    assert {
        row.id: (row.shard, row.hops) for row in assignments
    } == expected and hops > 2
    assert_balanced_and_contiguous(assignments, 5)


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.08), (0.25, 0.05)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    sharded_dfs = (
        assign_shards(spark.range(30_000), ["id"], n, slack=slack) for n in (24, 25)
    )
    before, after = (dict(df.select("id", "shard").collect()) for df in sharded_dfs)
    assert max(Counter(before.values()).values()) <= 30_000 / 24 * (1 + slack) + 1
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)


def test_document_shards_query_balances_rows_without_python_udfs(
    spark, small_data, corpus
):
    result_df = queries.document_shards(spark, small_data)
    rows = result_df.collect()
    assert_balanced_and_contiguous(rows, 24)
    assert {(*row[:4], row.grown_shard) for row in rows} == {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in corpus
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "SinglePartition")
    )


def test_shards_stay_balanced_with_edge_case_rows_and_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_LANE_ROWS", 10)
    documents = samples.documents(
        spark, samples.edge_case_rows() + [(4, str(n % 9)) for n in range(90)]
    )
    sharded_df = assign_shards(
        documents.withColumn("Shard", F.lit("old")), ["doc_id"], 7
    )
    assert sharded_df.columns == [*documents.columns, "shard", "slot", "hops"]
    assert_balanced_and_contiguous(sharded_df.collect(), 7)
    assert samples.row_multiset(sharded_df, *documents.columns) == samples.row_multiset(
        documents
    )


def test_write_shards_writes_consecutive_slots_and_does_not_overwrite(spark, tmp_path):
    sharded_df = assign_shards(
        samples.documents(spark, samples.edge_case_rows()), ["doc_id"], 2
    )
    write_shards(sharded_df, tmp_path / "shards", rows_per_file=3)
    tables = [
        pq.ParquetFile(path).read()
        for path in sorted(tmp_path.glob("shards/*/*/*.parquet"))
    ]
    slots = [table["slot"].to_pylist() for table in tables]
    assert slots == [[0, 1, 2], [3, 4, 5], [6], [0, 1, 2], [3, 4, 5]]
    stored = Counter(
        (row["doc_id"], row["text"]) for table in tables for row in table.to_pylist()
    )
    assert stored == Counter(samples.edge_case_rows())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(sharded_df, tmp_path / "shards")


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(samples.documents(spark, []), ["doc_id"], 24).isEmpty()
    with pytest.raises(ConfigurationError):
        assign_shards(spark.range(1), ["id"], 0)
