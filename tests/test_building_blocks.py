"""Tests for the shared operators used by the analyses: joins, ranking, sampling and key checks."""

from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tillmark.errors import DuplicateKeyError
from tillmark.operators import keys, sampling
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import number_rows
from tillmark.queries.inputs import DataFolder
from tillmark.queries.publishing import transactions_sample
from tillmark.session import create_isolated_session


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session without auto-broadcast or AQE partition coalescing to mimic large tables."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_isolated_session(spark, conf | {"spark.sql.shuffle.partitions": "10"})


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "as_key", ["{}", "concat('é\"', {})", "date_from_unix_date(int({}))"]
)
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    shuffling, how, as_key
):
    key_expr = as_key.format("CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END")
    fact_df = shuffling.range(9000).selectExpr("id", f"{key_expr} AS key")
    dim_df = shuffling.range(0, 9000, 2).selectExpr(
        f"{as_key.format('id')} AS key", "-id AS x"
    )
    thresholds = {"broadcast_bytes": 0, "rows_per_salt": 10}
    joined_df = lookup_join(fact_df, dim_df, "key", how, spread_by="id", **thresholds)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_row_numbers_and_running_totals_match_global_window(shuffling):
    df = shuffling.range(5000).selectExpr("id", "id % 7 AS size")
    order_by = [F.desc("size"), "id"]
    numbered = number_rows(df, order_by, running=["size"])
    global_window = Window.orderBy(*order_by)
    expected = df.select(
        "*",
        F.row_number().over(global_window).cast("long").alias("row_no"),
        F.sum("size").over(global_window).alias("running_size"),
    )
    assert_same_rows(numbered.rows, expected)
    assert (numbered.count, numbered.totals) == (
        5000,
        {"size": sum(i % 7 for i in range(5000))},
    )


def test_identical_rows_are_numbered_without_gaps(shuffling):
    numbered = number_rows(shuffling.range(300).selectExpr("1 AS one"), ["one"])
    assert sorted(row.row_no for row in numbered.rows.collect()) == list(range(1, 301))


def test_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(300_000)
    sample_df = sampling.exact_sample(df, "id")
    decile_counts = [
        size for _, size in sample_df.groupBy(F.expr("id DIV 30000")).count().collect()
    ]
    assert (
        sum(decile_counts) == 50_000
        and max(abs(size - 5000) for size in decile_counts) < 5 * 5000**0.5
    )
    assert_same_rows(sampling.exact_sample(df.repartition(3), "id"), sample_df)
    assert sampling.exact_sample(df, "id", seed=1).intersect(sample_df).count() < 10_000


def test_sampling_small_table_returns_all_rows(spark, awkward_data):
    lines = DataFolder(spark, awkward_data).lines()
    assert_same_rows(transactions_sample(spark, awkward_data), lines)


def test_stratum_counts_are_proportional_to_class_sizes():
    for sizes in ({0: a, 1: b} for a in range(1, 26) for b in range(1, 26)):
        quotas = sampling.allocate_stratum_counts(sizes, Fraction(1, 5))
        total = sum(sizes.values())
        assert sum(quotas.values()) == ceil(total / 5)
        for label, size in sizes.items():
            assert abs(quotas[label] - ceil(total / 5) * size / total) <= 1


@pytest.mark.parametrize(
    ("values", "duplicates"),
    [
        ("0L, 63, 64, -1, -64, -65, 9223372036854775807", 0),
        ("63L, 63, 63, -1, -1, 5", 2),
        ("1L, NULL", 0),
        ("1L, NULL, NULL", 1),
        ("'a', 'A', 'a '", 0),
        ("'a', 'b', 'a'", 1),
    ],
)
def test_duplicate_keys_are_counted(spark, values, duplicates):
    df = spark.sql(f"SELECT explode(array({values})) AS key")
    assert keys.count_duplicate_keys(df, "key") == duplicates


def test_duplicate_key_error_includes_table_name(spark):
    with pytest.raises(DuplicateKeyError, match="members holds 3 values of id"):
        keys.require_unique(spark.range(3).union(spark.range(9)), "id", "members")
