"""Read input tables from Parquet files or folders and validate them against their schemas."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.schemas import conform_to_schema
from tillmark.sources.locations import find_first_existing


def read_table(
    spark: SparkSession, path: str | os.PathLike, schema: StructType
) -> DataFrame:
    """Read the columns of `schema`, raising a clear error if the table or a column is missing."""
    location = find_first_existing(spark, [path])
    return conform_to_schema(spark.read.parquet(location.uri), schema, location.uri)
