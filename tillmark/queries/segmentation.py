"""Customer RFM values, scores and segments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.errors import EmptyInputError
from tillmark.functions.literals import empty_frame
from tillmark.operators import rfm, scoring, segment_history, segment_reports
from tillmark.plans import segmentation
from tillmark.queries.inputs import DataFolder
from tillmark.sources.warehouse import SCORES, SEGMENTS, VALUES

log = logging.getLogger(__name__)

SEGMENT_NAME_SQL = """
CASE WHEN greatest(r_score, f_score, m_score) = 1 THEN 'Lost'
     WHEN least(f_score, m_score) >= 4 AND r_score <= 2 THEN 'Can''t Lose Them'
     WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
     WHEN greatest(f_score, m_score) = 1 AND r_score >= 4 THEN 'Recent Customers'
     WHEN least(r_score, f_score, m_score) >= 3 THEN 'Loyal Customers'
     WHEN r_score >= 3 THEN if(greatest(f_score, m_score) <= 2, 'Promising', 'Potential Loyalists')
     WHEN r_score = 2 AND f_score IN (2, 3) AND m_score IN (2, 3) THEN 'Need Attention'
     WHEN greatest(f_score, m_score) <= 2 THEN if(r_score = 2, 'About to Sleep', 'Hibernating')
     WHEN least(f_score, m_score) >= 3 THEN 'At Risk'
     ELSE 'Other' END"""

# Continues a WITH clause that defines `snapshots`: RFM values with a `period` column.
_SCORING_STEPS_SQL = """
sorted AS (
    SELECT *, count(*) OVER (PARTITION BY period, metric) AS n,
           row_number() OVER (PARTITION BY period, metric ORDER BY value, customer_id) - 1 AS place
    FROM (SELECT period, customer_id, unnest(['recency', 'frequency', 'monetary']) AS metric,
                 unnest([recency, frequency, monetary]) AS value
          FROM snapshots WHERE recency IS NOT NULL)
), quintiles AS (
    SELECT period, metric, n, len(list_distinct(edges)) < 6 AS uses_rank, edges
    FROM (SELECT *, [(v[p // 5 + 1] + (v[(p + 4) // 5 + 1] - v[p // 5 + 1]) * (p % 5) * 0.2)
                     ::DECIMAL(19, 3) FOR p IN [j * (n - 1) FOR j IN range(6)]] AS edges
          FROM (SELECT period, metric, n, list(value ORDER BY place) AS v FROM sorted GROUP BY ALL))
), bins AS (
    SELECT period, customer_id, metric,
           if(uses_rank, if(place = 0, 1, (5 * place + n - 2) // (n - 1)),
              1 + len([edge FOR edge IN edges[2:5] IF edge < value]))::INT AS bin
    FROM sorted JOIN quintiles USING (period, metric, n)
), scores AS (
    FROM snapshots JOIN (
        SELECT period, customer_id, 6 - max(bin) FILTER (metric = 'recency') AS r_score,
               max(bin) FILTER (metric = 'frequency') AS f_score,
               max(bin) FILTER (metric = 'monetary') AS m_score
        FROM bins GROUP BY ALL
    ) USING (period, customer_id)
)"""


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's days since last purchase, order count and total spend."""
    return segmentation.store_values(DataFolder(spark, data_dir).warehouse())


RFM_VALUES_SQL = """
SELECT customer_id,
       (max(max(invoice_date)::DATE) OVER () + 1 - max(invoice_date)::DATE)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency, sum(total_price)::DECIMAL(18, 2) AS monetary,
       max(invoice_date)::DATE AS last_purchase_date
FROM loaded_transactions GROUP BY customer_id QUALIFY monetary > 0"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM quintile scores from 1 to 5, where 5 is best."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    warehouse.replace(VALUES, data.values())
    try:
        return segmentation.store_scores(warehouse)
    except EmptyInputError as error:
        log.warning("%s", error)
        return empty_frame(spark, schemas.RFM_SCORES)


RFM_SCORES_SQL = f"""
WITH snapshots AS (SELECT *, 0 AS period FROM ({RFM_VALUES_SQL})), {_SCORING_STEPS_SQL}
SELECT * EXCLUDE (period), concat(r_score, f_score, m_score) AS rfm_score,
       r_score + f_score + m_score AS rfm_total
FROM scores"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored customer to one of the twelve named segments."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    warehouse.replace(SCORES, scoring.score(data.values()))
    return segmentation.store_segments(warehouse)


CUSTOMER_SEGMENTS_SQL = (
    f"SELECT *, {SEGMENT_NAME_SQL} AS segment FROM ({RFM_SCORES_SQL})"
)


def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's quintile edges and whether ties forced rank-based scoring."""
    return scoring.quintile_edges(DataFolder(spark, data_dir).values())


RFM_QUINTILE_EDGES_SQL = f"""
WITH snapshots AS (SELECT *, 0 AS period FROM ({RFM_VALUES_SQL})), {_SCORING_STEPS_SQL}
SELECT metric, n AS customer_count, edges[1] AS edge_0, edges[2] AS edge_1, edges[3] AS edge_2,
       edges[4] AS edge_3, edges[5] AS edge_4, edges[6] AS edge_5, uses_rank
FROM quintiles"""


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers using approximate quintile edges computed in a single pass."""
    scores = scoring.score_approximately(DataFolder(spark, data_dir).values())
    return rfm.with_segment(
        scores.select("customer_id", *scoring.METRICS, *scoring.SCORE_COLUMNS)
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers at each score, with one column per RFM metric."""
    return segment_reports.score_distribution(DataFolder(spark, data_dir).segments())


SCORE_DISTRIBUTION_SQL = f"""
WITH scored AS ({RFM_SCORES_SQL})
SELECT score::INT AS score, (SELECT count(*) FROM scored WHERE r_score = score) AS r_customers,
       (SELECT count(*) FROM scored WHERE f_score = score) AS f_customers,
       (SELECT count(*) FROM scored WHERE m_score = score) AS m_customers
FROM range(1, 6) AS levels(score)"""


def rfm_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size and revenue of all 125 score combinations for targeting within segments."""
    return segment_reports.cell_summary(DataFolder(spark, data_dir).segments())


RFM_CELL_SUMMARY_SQL = f"""
WITH cells AS (
    SELECT (i // 25 + 1)::INT AS r_score, (i // 5 % 5 + 1)::INT AS f_score,
           (i % 5 + 1)::INT AS m_score
    FROM range(125) AS numbers(i)
)
SELECT concat(r_score, f_score, m_score) AS rfm_score, r_score, f_score, m_score,
       {SEGMENT_NAME_SQL} AS segment, count(customer_id) AS customer_count,
       coalesce(sum(monetary), 0)::DECIMAL(18, 2) AS total_revenue
FROM cells LEFT JOIN ({RFM_SCORES_SQL}) USING (r_score, f_score, m_score)
GROUP BY r_score, f_score, m_score"""


def monthly_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time segment snapshots as of the end of each month."""
    return segment_history.monthly_segments(DataFolder(spark, data_dir).sales())


MONTHLY_SEGMENT_HISTORY_SQL = f"""
WITH months AS (
    SELECT strftime(invoice_date, '%Y-%m') AS period, max(invoice_date) AS last_time
    FROM loaded_transactions GROUP BY ALL
), snapshots AS (
    SELECT period, customer_id, max(last_time)::DATE + 1 - max(invoice_date)::DATE AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(total_price)::DECIMAL(18, 2) AS monetary
    FROM months JOIN loaded_transactions ON invoice_date <= last_time
    GROUP BY ALL HAVING monetary > 0
), {_SCORING_STEPS_SQL}
SELECT period AS as_of_month, {SEGMENT_NAME_SQL} AS segment, count(*) AS customer_count,
       sum(monetary)::DECIMAL(18, 2) AS total_revenue
FROM scores GROUP BY ALL"""


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts, keys and amounts across transactions and the three customer tables."""
    data = DataFolder(spark, data_dir)
    values = data.values()
    scores = scoring.score(values)
    derived_tables = {
        VALUES: values,
        SCORES: scores,
        SEGMENTS: rfm.with_segment(scores),
    }
    return segmentation.reconcile(
        {"loaded_transactions": data.lines(), **derived_tables}
    )


WAREHOUSE_RECONCILIATION_SQL = f"""
WITH entries(step, key, customer_id, amount) AS (
    SELECT 1, line_id, customer_id, total_price FROM loaded_transactions
    UNION ALL SELECT 2, customer_id, customer_id, monetary FROM ({RFM_VALUES_SQL})
    UNION ALL SELECT 3, customer_id, customer_id, monetary FROM ({RFM_SCORES_SQL})
    UNION ALL SELECT 4, customer_id, customer_id, monetary FROM ({CUSTOMER_SEGMENTS_SQL})
), steps(step, table_name) AS (
    VALUES (1, 'loaded_transactions'), (2, 'rfm_values'), (3, 'rfm_scores'),
           (4, 'customer_segments')
), totals AS (
    SELECT step, table_name, count(key) AS row_count,
           count(DISTINCT customer_id) AS customer_count,
           count(DISTINCT key) FILTER (holders > 1) AS duplicate_keys,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount
    FROM steps
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY step, key) AS holders FROM entries)
    USING (step) GROUP BY ALL
)
SELECT * EXCLUDE (step), lag(customer_count) OVER earlier - customer_count AS customers_dropped,
       (lag(total_amount) OVER earlier - total_amount)::DECIMAL(18, 2) AS amount_dropped
FROM totals WINDOW earlier AS (ORDER BY step)"""
