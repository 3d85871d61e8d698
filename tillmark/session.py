"""Helpers for creating Spark sessions and running concurrent jobs within a session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates a few hundred classes; the default cache of 100 would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, sketch aggregations fall back to sorting at 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

CONCURRENT_JOBS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillmark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a copy of `spark` with isolated config, temporary views and current database."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **(settings or {})}.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Results are returned in step order. If any steps fail, the exception from the first of them
    is raised after all steps have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
