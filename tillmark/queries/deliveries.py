"""Incremental load queries: merge new raw rows into the loaded lines and report the changes."""

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.plans import deliveries, segmentation
from tillmark.queries.ingest import CLEAN_TRANSACTIONS_SQL
from tillmark.queries.inputs import DataFolder
from tillmark.queries.revenue import DAILY_REVENUE_SQL
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL, RFM_VALUES_SQL
from tillmark.queries.sql_helpers import substitute_lines_source


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming batch into a copy of the loaded lines, skipping duplicates."""
    source = DataFolder(spark, data_dir)
    warehouse = source.empty_warehouse()
    warehouse.lines.replace(source.lines())
    max_existing_id = warehouse.lines.highest_id()
    deliveries.merge(warehouse, source.raw())
    return warehouse.lines.read().selectExpr(
        f"if(line_id > {max_existing_id}, NULL, line_id) AS stored_line_id",
        f"line_id > {max_existing_id} AS is_new",
        *schemas.CLEAN_LINES.names,
    )


_SAME_LINE_SQL = " AND ".join(
    f"delivered.{column} IS NOT DISTINCT FROM held.{column}"
    for column in schemas.CLEAN_LINES.names
)
MERGE_NEW_TRANSACTIONS_SQL = f"""
SELECT line_id AS stored_line_id, false AS is_new, * EXCLUDE (line_id) FROM loaded_transactions
UNION ALL
SELECT NULL, true, * FROM ({CLEAN_TRANSACTIONS_SQL}) AS delivered
ANTI JOIN loaded_transactions AS held ON {_SAME_LINE_SQL}"""


def rfm_values_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert RFM values for the incoming batch, marking each row as inserted, updated or kept."""
    source = DataFolder(spark, data_dir)
    warehouse = source.warehouse()
    segmentation.store_values(warehouse)
    deliveries.merge(warehouse, source.raw())
    return deliveries.update_values(warehouse)


RFM_VALUES_UPSERT_SQL = f"""
WITH earlier AS ({RFM_VALUES_SQL}),
     later AS ({substitute_lines_source(RFM_VALUES_SQL, MERGE_NEW_TRANSACTIONS_SQL)})
SELECT later.*,
       CASE WHEN earlier.customer_id IS NULL THEN 'inserted'
            WHEN later.frequency = earlier.frequency AND later.monetary = earlier.monetary
             AND later.last_purchase_date IS NOT DISTINCT FROM earlier.last_purchase_date
                THEN 'kept'
            ELSE 'updated' END AS change_type
FROM later LEFT JOIN earlier USING (customer_id)"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer transitions between segments after merging the incoming batch."""
    source = DataFolder(spark, data_dir)
    warehouse = source.segmented_warehouse()
    deliveries.merge(warehouse, source.raw())
    return deliveries.refresh_segments(warehouse)


SEGMENT_MIGRATION_SQL = f"""
WITH earlier AS ({CUSTOMER_SEGMENTS_SQL}),
     later AS ({substitute_lines_source(CUSTOMER_SEGMENTS_SQL, MERGE_NEW_TRANSACTIONS_SQL)})
SELECT coalesce(earlier.segment, 'Unsegmented') AS from_segment,
       coalesce(later.segment, 'Unsegmented') AS to_segment, count(*) AS customer_count,
       coalesce(sum(earlier.monetary), 0)::DECIMAL(18, 2) AS monetary_before,
       coalesce(sum(later.monetary), 0)::DECIMAL(18, 2) AS monetary_after
FROM earlier FULL JOIN later USING (customer_id) GROUP BY ALL"""


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous and restated revenue for each day affected by the incoming batch."""
    source = DataFolder(spark, data_dir)
    warehouse = source.warehouse()
    deliveries.store_daily_revenue(warehouse)
    deliveries.merge(warehouse, source.raw())
    return deliveries.restate_daily_revenue(warehouse)


DAILY_REVENUE_RESTATEMENT_SQL = f"""
SELECT invoice_date::DATE AS order_date, count(*) FILTER (is_new) AS new_lines,
       earlier.revenue AS previous_revenue, earlier.order_count AS previous_order_count,
       sum(total_price)::DECIMAL(18, 2) AS revenue, count(DISTINCT invoice_no) AS order_count
FROM ({MERGE_NEW_TRANSACTIONS_SQL})
LEFT JOIN ({DAILY_REVENUE_SQL}) AS earlier ON earlier.order_date = invoice_date::DATE
WHERE invoice_date IS NOT NULL GROUP BY ALL HAVING bool_or(is_new)"""
