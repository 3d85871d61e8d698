"""A CSV dialect that round-trips losslessly: UTF-8, header row, doubled quotes and ISO dates."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Fields may contain newlines, so files are not splittable and each is read by a single task.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless `nullValue` is set to something else.
_NULL_SENTINEL = uuid.uuid4().hex


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for this dialect. Nulls are written as empty fields, empty strings as `""`.

    Timestamps include fractional seconds only when they are nonzero.
    """
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = df.withColumns(
        {name: df[name].cast("string") for name in timestamp_cols}
    )
    return output_df.write.format("csv").options(
        **_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files in this dialect, failing fast on a header or type mismatch."""
    reader = spark.read.schema(schema).options(
        **_DIALECT,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path)
