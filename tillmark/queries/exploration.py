"""Chart datasets for exploratory data analysis (EDA)."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import customers, distributions
from tillmark.operators.scoring import METRICS, filter_scorable_customers
from tillmark.plans import charts
from tillmark.queries.inputs import DataFolder
from tillmark.queries.revenue import (
    MONTHLY_REVENUE_SQL,
    TOP_FOREIGN_COUNTRIES_SQL,
    WEEKDAY_REVENUE_SQL,
)
from tillmark.queries.segment_reports import SEGMENT_DISTRIBUTION_SQL
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL, RFM_SCORES_SQL


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of recency, frequency and spend with automatic binning."""
    return distributions.histograms(
        filter_scorable_customers(DataFolder(spark, data_dir).values()), METRICS
    )


RFM_HISTOGRAMS_SQL = f"""
WITH amounts AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           (100 * unnest([recency, frequency, monetary]))::HUGEINT AS value
    FROM ({RFM_SCORES_SQL})
), shapes AS (
    SELECT metric, count(*) AS n, min(value) AS low, max(value) - low AS extent,
           quantile_cont(value::DOUBLE, 0.75) - quantile_cont(value::DOUBLE, 0.25) AS spread,
           ceil(round(extent * cbrt(n) / nullif(2 * spread, 0), 9)) AS by_spread,
           if(extent = 0, 1, greatest(ceil(1 + log2(n)), by_spread))::BIGINT AS bin_count
    FROM amounts GROUP BY metric
)
SELECT metric, bin_no, bin_count, (low + extent * (bin_no - 1) / bin_count) / 100 AS bin_lower,
       (low + extent * bin_no / bin_count) / 100 AS bin_upper, count(*) AS customer_count
FROM (SELECT *, least((value - low) * bin_count // nullif(extent, 0) + 1, bin_count)::BIGINT bin_no
      FROM amounts JOIN shapes USING (metric))
GROUP BY ALL"""


def rfm_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed density curves to overlay on the RFM histograms."""
    return distributions.density_curves(
        filter_scorable_customers(DataFolder(spark, data_dir).values()), METRICS
    )


def recency_frequency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers by segment, recency and frequency for the scatter and bubble charts."""
    return distributions.scatter_points(DataFolder(spark, data_dir).segments())


RECENCY_FREQUENCY_POINTS_SQL = f"""
SELECT segment, recency, frequency, count(*) AS customer_count,
       sum(monetary)::DECIMAL(18, 2) AS total_monetary
FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY ALL"""


def monetary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of spend per segment, ranked by median."""
    return distributions.spend_boxplot_stats(DataFolder(spark, data_dir).segments())


MONETARY_BOX_STATS_SQL = f"""
WITH spend AS (SELECT segment, monetary FROM ({CUSTOMER_SEGMENTS_SQL})), boxes AS (
    SELECT segment, quantile_cont(monetary::DOUBLE, 0.25)::DECIMAL(20, 4) AS q1,
           quantile_cont(monetary::DOUBLE, 0.5)::DECIMAL(20, 4) AS q2,
           quantile_cont(monetary::DOUBLE, 0.75)::DECIMAL(20, 4) AS q3
    FROM spend GROUP BY segment
)
SELECT segment, row_number() OVER (ORDER BY q2, segment)::INT AS rank_no,
       count(*) AS customer_count, q1, q2, q3,
       least(q1, min(monetary) FILTER (inside)) AS whisker_low,
       greatest(q3, max(monetary) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count,
       (SELECT quantile_cont(monetary::DOUBLE, 0.95)::DECIMAL(20, 4) FROM spend) AS axis_limit
FROM (SELECT *, monetary BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM spend JOIN boxes USING (segment))
GROUP BY segment, q1, q2, q3"""


def rfm_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the RFM scores and their underlying values."""
    return distributions.correlations(
        DataFolder(spark, data_dir).segments(), charts.CORRELATION_COLUMNS
    )


RFM_CORRELATIONS_SQL = f"WITH scored AS MATERIALIZED ({RFM_SCORES_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS metric_a, '{b}' AS metric_b,
       if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
FROM scored""" for a in charts.CORRELATION_COLUMNS for b in charts.CORRELATION_COLUMNS
)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 segmented customers by spend, with IDs cast to strings for chart labels."""
    return customers.top_spenders(DataFolder(spark, data_dir).segments())


TOP_SPENDERS_SQL = f"""
SELECT row_number() OVER (ORDER BY monetary DESC, members.customer_id)::INT AS rank_no,
       * REPLACE (customer_id::VARCHAR AS customer_id)
FROM ({CUSTOMER_SEGMENTS_SQL}) AS members QUALIFY rank_no <= 15"""


def eda_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten chart datasets and return their row counts."""
    return charts.store_charts(DataFolder(spark, data_dir).segmented_warehouse())


EDA_CHART_DATASETS_SQL = " UNION ALL ".join(
    f"SELECT {chart_no} AS chart_no, '{name}' AS dataset_name, count(*) AS row_count FROM ({sql})"
    for chart_no, (name, sql) in enumerate(
        [
            ("monthly_revenue", MONTHLY_REVENUE_SQL),
            ("top_foreign_countries", TOP_FOREIGN_COUNTRIES_SQL),
            ("rfm_histograms", RFM_HISTOGRAMS_SQL),
            ("segment_counts", SEGMENT_DISTRIBUTION_SQL),
            ("segment_distribution", SEGMENT_DISTRIBUTION_SQL),
            ("recency_frequency_points", RECENCY_FREQUENCY_POINTS_SQL),
            ("monetary_box_stats", MONETARY_BOX_STATS_SQL),
            ("rfm_correlations", RFM_CORRELATIONS_SQL),
            ("top_spenders", TOP_SPENDERS_SQL),
            ("weekday_revenue", WEEKDAY_REVENUE_SQL),
        ],
        start=1,
    )
)
