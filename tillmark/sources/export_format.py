"""The export file format: ISO-8859-1 text with a header and one record per physical line.

Spark's CSV reader silently repairs broken quoting and skips blank lines, but the audit must cover
every input line. Files are therefore read as plain text and validated against a strict regex.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark import schemas

ENCODING = "ISO-8859-1"
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# A field is either fully quoted, with embedded quotes doubled, or ends at the next comma.
_TEXT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_NUMBER_PATTERNS = {
    "quantity": r"-?\d++",
    "unit_price": r"-?\d++(?:\.\d++)?",
    "customer_id": r"-?\d++(?:\.0)?",
}
# Integers with too few digits to overflow their column types.
_SHORT_NUMBER_PATTERNS = {
    "quantity": r"-?\d{1,9}+",
    "customer_id": r"-?\d{1,18}+(?:\.0)?",
}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Decode `line_bytes` into `text` and add a `kind`: `empty`, `malformed` or `well_formed`."""
    kind = (
        F.when(F.length("line_bytes") == 0, "empty")
        .when(_is_well_formed(F.col("text")), "well_formed")
        .otherwise("malformed")
    )
    return lines.withColumn("text", F.decode("line_bytes", ENCODING)).withColumn(
        "kind", kind
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines into typed raw rows, keeping their `file_name`."""
    valid_df = classify_lines(lines).filter("kind = 'well_formed'")
    split_df = valid_df.select("file_name", _fields(F.col("text")).alias("fields"))
    columns = enumerate(schemas.RAW_LINES.names)
    return split_df.select(
        "file_name", *(_cast_field(split_df.fields[i], name) for i, name in columns)
    )


def _is_well_formed(text: Column) -> Column:
    """Check that a line matches the record pattern and that its integers do not overflow.

    One regex match is enough for almost every line. Only very long integers need a trial cast.
    """
    pattern = _build_record_pattern(_NUMBER_PATTERNS)
    is_parseable = text.rlike(pattern)
    for column in _SHORT_NUMBER_PATTERNS:
        field = F.regexp_extract(
            text, pattern, schemas.RAW_LINES.names.index(column) + 1
        )
        digits = F.btrim(field, F.lit('"'))
        is_parseable &= (digits == "") | _cast_field(digits, column).isNotNull()
    return (
        text.rlike(_build_record_pattern(_NUMBER_PATTERNS | _SHORT_NUMBER_PATTERNS))
        | is_parseable
    )


def _build_record_pattern(number_patterns: dict[str, str]) -> str:
    """Build a full-line regex with one capture group per field. Numbers may be quoted or empty."""
    patterns = {
        column: f'{regex}|"(?:{regex})?"|' for column, regex in number_patterns.items()
    }
    groups = (
        f"({patterns.get(column, _TEXT_FIELD_PATTERN)})"
        for column in schemas.RAW_LINES.names
    )
    return r"\A" + ",".join(groups) + r"\z"


def _fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    quoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_TEXT_FIELD_PATTERN}),")
    )
    unquoted = F.transform(quoted, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(field: Column, column: str) -> Column:
    """Cast a field to its column's type, returning null if it is empty or overflows."""
    value = F.nullif(field, F.lit(""))
    if column == "customer_id":
        value = F.substring_index(value, ".", 1)
    return value.try_cast(schemas.RAW_LINES[column].dataType).alias(column)
