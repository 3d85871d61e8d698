"""Queries for the web dashboard's widgets and customer table."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import search
from tillmark.plans import dashboard
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL, SCORE_DISTRIBUTION_SQL
from tillmark.queries.sql_helpers import rounded_division_sql


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard datasets and return the metrics for its KPI cards and charts."""
    return dashboard.refresh(DataFolder(spark, data_dir).segmented_warehouse())


DASHBOARD_REFRESH_SQL = f"""
WITH members AS ({CUSTOMER_SEGMENTS_SQL}), paid AS (
    FROM loaded_transactions WHERE total_price != 0
), totals AS (
    SELECT count(*) AS n, coalesce(sum(monetary), 0) AS spend,
           coalesce(spend::DOUBLE / nullif(sum(frequency), 0), 0) AS per_order,
           coalesce({rounded_division_sql("spend", "sum(frequency)", "DOUBLE")}, 0) AS per_order_shown,
           coalesce((2 * sum(recency) + n) // (2 * n), 0)::BIGINT AS days
    FROM members
)
SELECT 'kpi' AS widget, unnest(['customers', 'revenue', 'avg_order_value', 'avg_recency']) AS label,
       unnest([n, spend::DOUBLE, per_order, days]) AS value,
       unnest([printf('%,d', n), printf('$%,.2f', spend::DOUBLE), printf('$%,.2f', per_order_shown),
               printf('%,d days', days)]) AS display_text
FROM totals
UNION ALL
SELECT unnest(['segment_customers', 'segment_avg_monetary']), segment,
       unnest([count(*), avg(monetary::DOUBLE)]), NULL
FROM members GROUP BY segment
UNION ALL
SELECT unnest(['r_score', 'f_score', 'm_score']), score::VARCHAR,
       unnest([r_customers, f_customers, m_customers]), NULL
FROM ({SCORE_DISTRIBUTION_SQL})
UNION ALL
SELECT 'monthly_revenue', strftime(invoice_date, '%Y-%m') AS label, sum(total_price), NULL
FROM paid WHERE invoice_date IS NOT NULL GROUP BY label
UNION ALL
(SELECT 'top_countries', country, sum(total_price) AS value, NULL
 FROM paid WHERE country != '' GROUP BY country ORDER BY value DESC, country LIMIT 10)"""


def customer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 customers per request, after ID search, filtering and sorting."""
    source = DataFolder(spark, data_dir)
    return search.get_first_page_per_request(
        source.segments(), source.search_requests()
    )


CUSTOMER_SEARCH_SQL = f"""
WITH found AS (
    SELECT *, if(sort_column = 'segment', lower(segment), '') AS sort_text,
           CASE sort_column WHEN 'customer_id' THEN customer_id WHEN 'recency' THEN recency
                WHEN 'frequency' THEN frequency WHEN 'r_score' THEN r_score
                WHEN 'f_score' THEN f_score WHEN 'm_score' THEN m_score WHEN 'segment' THEN 0
                ELSE monetary END AS sort_number
    FROM search_requests JOIN ({CUSTOMER_SEGMENTS_SQL})
      ON contains(customer_id::VARCHAR, coalesce(search_text, ''))
     AND coalesce(segment_filter, 'All') IN ('All', segment)
)
SELECT request_id, row_number() OVER page_order::INT AS rank_no, customer_id, recency, frequency,
       monetary, r_score, f_score, m_score, segment
FROM found
WINDOW page_order AS (
    PARTITION BY request_id
    ORDER BY if(sort_ascending, sort_number, -sort_number), if(sort_ascending, sort_text, ''),
             sort_text DESC, customer_id
)
QUALIFY rank_no <= 100"""
