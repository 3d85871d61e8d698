"""Embed small Python values, such as model parameters, as literals in a query plan.

Values are serialized to a single JSON string that Catalyst constant-folds into a literal. Unlike
`createDataFrame`, this starts no Python workers. Schemas use DDL, such as `name STRING, size INT`.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or dictionary to a literal of the given SQL type."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing fields with null."""
    rows_literal = literal(list(rows), f"ARRAY<STRUCT<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def join_literals(
    df: DataFrame, join_key: str, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Inner join a few literal rows to add the `schema_ddl` columns without a broadcast job."""
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[join_key]].append(row)
    entries = literal(
        [{"key": key, "rows": key_rows} for key, key_rows in rows_by_key.items()],
        f"ARRAY<STRUCT<key {dict(df.dtypes)[join_key]}, rows ARRAY<STRUCT<{schema_ddl}>>>>",
    )
    return df.select("*", F.inline(F.map_from_entries(entries)[F.col(join_key)]))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return literal_frame(spark, [], schema.toDDL())
