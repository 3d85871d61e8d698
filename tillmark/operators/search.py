"""ID search, segment filtering, sorting and pagination for the dashboard's customer table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import literal
from tillmark.functions.money import to_cents
from tillmark.functions.segments import (
    ALL_SEGMENT,
    SEGMENT_NAMES,
    explode_segment_with_all,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import top
from tillmark.operators.scoring import METRICS, SCORE_COLUMNS

TABLE_COLUMNS = ("customer_id", *METRICS, *SCORE_COLUMNS, "segment")
DEFAULT_SORT = "monetary"
PAGE_SIZE = 100


def get_first_page(
    segments: DataFrame,
    search_text: str = "",
    segment: str = ALL_SEGMENT,
    sort_column: str = DEFAULT_SORT,
    ascending: bool = False,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of matching customers. Unknown sort columns fall back to `monetary`."""
    matches = segments.filter(F.col("customer_id").cast("string").contains(search_text))
    if segment != ALL_SEGMENT:
        matches = matches.filter(F.col("segment") == segment)
    sort_key = _sort_key(F.lit(sort_column), F.lit(ascending))
    return top(matches.select(*TABLE_COLUMNS), size, sort_key, "customer_id")


def get_first_page_per_request(
    segments: DataFrame, requests: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page for each search request in a single pass over the customers.

    Each customer is joined to the requests for its own segment and those for all segments. Each
    task keeps its top `size` customers per request, so only those rows are shuffled.
    """
    filled_requests = requests.fillna(
        {"search_text": "", "segment_filter": ALL_SEGMENT}
    )
    customers = segments.select(
        *TABLE_COLUMNS, F.col("customer_id").cast("string").alias("id_text")
    ).withColumn("segment_filter", explode_segment_with_all())
    request_window = Window.partitionBy("request_id").orderBy("sort_key", "customer_id")
    return (
        lookup_join(
            customers,
            filled_requests,
            "segment_filter",
            "inner",
            spread_by="customer_id",
        )
        .filter("contains(id_text, search_text)")
        .withColumn(
            "sort_key", _sort_key(F.col("sort_column"), F.col("sort_ascending"))
        )
        .select(
            "request_id",
            F.row_number().over(request_window).alias("rank_no"),
            *TABLE_COLUMNS
        )
        .filter(F.col("rank_no") <= size)
    )


def _sort_key(sort_column: Column, ascending: Column) -> Column:
    """Build an integer key whose ascending order matches the requested column and direction."""
    sorted_segments = literal(sorted(SEGMENT_NAMES, key=str.lower), "ARRAY<STRING>")
    value = F.when(
        sort_column == "segment", F.array_position(sorted_segments, F.col("segment"))
    )
    for column in TABLE_COLUMNS:
        if column not in ("segment", DEFAULT_SORT):
            value = value.when(sort_column == column, F.col(column))
    value = value.otherwise(to_cents(DEFAULT_SORT))
    return F.when(ascending, value).otherwise(F.bitwise_not(value))
