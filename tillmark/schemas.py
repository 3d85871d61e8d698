"""Schema definitions for the input and warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillmark.errors import SchemaError

MONEY = DecimalType(18, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


FILE_LINES = _schema(
    file_name=StringType(), line_no=LongType(), line_bytes=BinaryType()
)

RAW_LINES = _schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=StringType(),
    unit_price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)

CLEAN_LINES = _schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampNTZType(),
    unit_price=DecimalType(10, 2),
    customer_id=LongType(),
    country=StringType(),
    total_price=DecimalType(12, 2),
)

STORED_LINES = _concat_schemas(_schema(line_id=LongType()), CLEAN_LINES)

RFM_VALUES = _schema(
    customer_id=LongType(),
    recency=IntegerType(),
    frequency=LongType(),
    monetary=MONEY,
    last_purchase_date=DateType(),
)

RFM_SCORES = _concat_schemas(
    RFM_VALUES,
    _schema(
        r_score=IntegerType(),
        f_score=IntegerType(),
        m_score=IntegerType(),
        rfm_score=StringType(),
        rfm_total=IntegerType(),
    ),
)

CUSTOMER_SEGMENTS = _concat_schemas(RFM_SCORES, _schema(segment=StringType()))

COUNTRY_REGIONS = _schema(country=StringType(), region_name=StringType())

SEARCH_REQUESTS = _schema(
    request_id=LongType(),
    search_text=StringType(),
    segment_filter=StringType(),
    sort_column=StringType(),
    sort_ascending=BooleanType(),
)


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the columns of `schema`. Raise SchemaError if `source` is missing any."""
    actual = dict(df.dtypes)
    missing = [name for name in schema.names if name not in actual]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if list(actual.items()) == expected:
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected)
    )
