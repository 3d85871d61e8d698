"""Queries that read, clean and load export files, and audit each step."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.errors import EmptyInputError
from tillmark.functions.literals import empty_frame
from tillmark.operators import cleaning, quality, rfm
from tillmark.operators.scoring import score
from tillmark.plans import full_run, ingest, repair
from tillmark.plans.segmentation import store_values
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL, RFM_VALUES_SQL
from tillmark.queries.sql_helpers import substitute_lines_source
from tillmark.sources import export_files
from tillmark.sources.export_format import HEADER
from tillmark.sources.warehouse import SCORES, SEGMENTS

log = logging.getLogger(__name__)

_RECORD_PATTERN = ",".join(["""("(?:[^"]|"")*"|[^",][^,]*|)"""] * 8)
_EXTRACT_FIELDS_SQL = ", ".join(
    f"regexp_extract(text, '^{_RECORD_PATTERN}$', {group})" for group in range(1, 9)
)
_PARSED_LINES_SQL = f"""
WITH decoded AS (
    SELECT file_name, line_no, coalesce(array_to_string(
        [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], ''
    ), '') AS text
    FROM export_file_lines
), split AS (
    SELECT *, regexp_full_match(text, '{_RECORD_PATTERN}') AS is_record,
           [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN [{_EXTRACT_FIELDS_SQL}]] AS f
    FROM decoded
), typed AS (
    SELECT *, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
           try_cast(regexp_extract(f[4], '^-?[0-9]+$') AS INT) AS quantity, f[5] AS invoice_date,
           try_cast(regexp_extract(f[6], '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS unit_price,
           try_cast(regexp_extract(f[7], '^(-?[0-9]+)([.]0)?$', 1) AS BIGINT) AS customer_id,
           f[8] AS country
    FROM split
)
SELECT *, is_record AND (f[4] IS NULL) = (quantity IS NULL)
          AND (f[6] IS NULL) = (unit_price IS NULL)
          AND (f[7] IS NULL) = (customer_id IS NULL) AS well_formed
FROM typed"""

_CHECKED_ROWS_SQL = """
SELECT *, count(*) AS copies, try_cast(unit_price::VARCHAR AS DECIMAL(28, 6)) AS price,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN invoice_no LIKE 'C%' THEN 'cancelled'
            WHEN NOT coalesce(quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price), false)
                THEN 'not_positive'
            WHEN price IS NULL OR price >= 99999999.995 OR quantity * price >= 9999999999.995
                THEN 'too_large'
            ELSE 'duplicate' END AS reason,
       copies - (reason = 'duplicate')::INT AS removed_rows
FROM raw_transactions
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         country"""


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export files, quarantining malformed lines instead of repairing them."""
    data = DataFolder(spark, data_dir)
    return ingest.read_delivery(data.empty_warehouse(), data.deliveries())


READ_EXPORT_FILES_SQL = f"""
SELECT file_name, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country
FROM ({_PARSED_LINES_SQL}) WHERE line_no != 1 AND well_formed"""


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's lines by parse status to detect corrupt or empty files."""
    return export_files.open_export_source(
        spark, DataFolder(spark, data_dir).deliveries()
    ).audit()


EXPORT_FILE_AUDIT_SQL = f"""
SELECT file_name, bool_or(line_no = 1 AND text = '{HEADER}') AS header_ok,
       count(*) FILTER (line_no != 1) AS data_lines,
       count(*) FILTER (line_no != 1 AND text = '') AS empty_lines,
       count(*) FILTER (line_no != 1 AND text != '' AND NOT well_formed) AS malformed_lines,
       count(*) FILTER (line_no != 1 AND well_formed) AS well_formed_lines
FROM ({_PARSED_LINES_SQL}) GROUP BY file_name"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, typed and deduplicated transaction lines with their totals."""
    data = DataFolder(spark, data_dir)
    return ingest.store_cleaned(data.empty_warehouse(), data.raw())


CLEAN_TRANSACTIONS_SQL = rf"""
SELECT invoice_no, stock_code, description, quantity,
       CASE WHEN regexp_matches(invoice_date, '^0000|/0000') THEN NULL
            WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(invoice_date, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
       round(price, 2)::DECIMAL(10, 2) AS unit_price, customer_id, country,
       round(quantity * price, 2)::DECIMAL(12, 2) AS total_price
FROM ({_CHECKED_ROWS_SQL}) WHERE removed_rows < copies"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each cleaning rule."""
    return cleaning.build_cleaning_funnel(DataFolder(spark, data_dir).raw())


CLEANING_FUNNEL_SQL = f"""
WITH steps(step_no, step_name) AS (
    VALUES (1, 'no_customer'), (2, 'cancelled'), (3, 'not_positive'), (4, 'too_large'),
           (5, 'duplicate')
), removed AS (
    SELECT step_no, step_name, coalesce(sum(removed_rows), 0)::BIGINT AS rows_removed
    FROM steps LEFT JOIN ({_CHECKED_ROWS_SQL}) ON reason = step_name GROUP BY ALL
), remaining AS (
    SELECT *, ((SELECT count(*) FROM raw_transactions)
               - sum(rows_removed) OVER (ORDER BY step_no))::BIGINT AS rows_out
    FROM removed
)
SELECT step_no, step_name, rows_out + rows_removed AS rows_in, rows_removed, rows_out
FROM remaining"""


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined during cleaning, with their rejection reasons."""
    data = DataFolder(spark, data_dir)
    return ingest.store_rejected(data.empty_warehouse(), data.raw())


REJECTED_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (copies, price) FROM ({_CHECKED_ROWS_SQL}) WHERE removed_rows > 0"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in each raw column before cleaning."""
    return quality.profile_columns(DataFolder(spark, data_dir).raw())


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS missing_count, count(DISTINCT {column}) AS distinct_count
FROM (SELECT * REPLACE (if(isnan(unit_price), NULL, unit_price) AS unit_price)
      FROM raw_transactions)""" for column in schemas.RAW_LINES.names)


def double_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines in the loaded transactions and the excess revenue they cause."""
    return quality.find_duplicate_lines(DataFolder(spark, data_dir).lines())


DOUBLE_LOAD_AUDIT_SQL = """
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, customer_id, invoice_no,
       count(*) AS copies, (sum(total_price) - total_price)::DECIMAL(18, 2) AS excess_revenue
FROM loaded_transactions
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         country, total_price
HAVING count(*) > 1"""


def double_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lines in a copy of the warehouse and report the impact per customer."""
    data = DataFolder(spark, data_dir)
    warehouse = data.empty_warehouse()
    warehouse.lines.replace(data.lines())
    scores = score(store_values(warehouse))
    warehouse.replace(SCORES, scores)
    warehouse.replace(SEGMENTS, rfm.with_segment(scores))
    return repair.remove_double_loads(warehouse)


_FIRST_COPIES_SQL = "SELECT DISTINCT * EXCLUDE (line_id) FROM loaded_transactions"
_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, count(*) AS lines, sum(total_price) AS amount
FROM loaded_transactions GROUP BY ALL"""
DOUBLE_LOAD_REPAIR_SQL = f"""
WITH held AS ({_CUSTOMER_TOTALS_SQL}),
     kept AS ({substitute_lines_source(_CUSTOMER_TOTALS_SQL, _FIRST_COPIES_SQL)}),
     earlier AS ({CUSTOMER_SEGMENTS_SQL}),
     later AS ({substitute_lines_source(CUSTOMER_SEGMENTS_SQL, _FIRST_COPIES_SQL)})
SELECT customer_id, kept.lines AS lines_kept, held.lines - kept.lines AS lines_removed,
       kept.amount::DECIMAL(18, 2) AS amount_kept,
       (held.amount - kept.amount)::DECIMAL(18, 2) AS amount_removed,
       earlier.segment AS previous_segment, later.segment
FROM held JOIN kept USING (customer_id)
LEFT JOIN earlier USING (customer_id) LEFT JOIN later USING (customer_id)"""


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows, load them into a new warehouse, and summarize the loaded tables."""
    data = DataFolder(spark, data_dir)
    warehouse = data.empty_warehouse()
    ingest.store_cleaned(warehouse, data.raw())
    return ingest.load(warehouse)


LOAD_WAREHOUSE_SQL = f"""
SELECT 'transactions' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS total_amount,
       max(invoice_date)::DATE AS last_day
FROM ({CLEAN_TRANSACTIONS_SQL})
UNION ALL
SELECT 'rfm_values', count(*), count(DISTINCT customer_id),
       coalesce(sum(monetary), 0)::DECIMAL(18, 2), max(last_purchase_date)
FROM ({substitute_lines_source(RFM_VALUES_SQL, CLEAN_TRANSACTIONS_SQL)})"""


def files_to_segments_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from source files to charts and exports, and return the segments."""
    data = DataFolder(spark, data_dir)
    try:
        return full_run.run_all(data.empty_warehouse(), data.deliveries())
    except EmptyInputError as error:
        log.warning("%s", error)
        return empty_frame(spark, schemas.CUSTOMER_SEGMENTS)


FILES_TO_SEGMENTS_RUN_SQL = f"""
WITH raw_transactions AS MATERIALIZED (SELECT * EXCLUDE (file_name) FROM ({READ_EXPORT_FILES_SQL}))
FROM ({substitute_lines_source(CUSTOMER_SEGMENTS_SQL, CLEAN_TRANSACTIONS_SQL)})"""
