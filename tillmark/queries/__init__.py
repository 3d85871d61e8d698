"""Analyses exposed as `query(spark, data_dir)` functions over a directory of Parquet tables.

A query that wraps a job runs it in a new scratch warehouse and returns its output. To persist
the results, run the job from `tillmark.plans` against your own warehouse.

Queries that can be expressed in SQL are followed by a `..._SQL` constant. This is the DuckDB
reference implementation that tests compare against, written for clarity rather than scale.
"""
