"""Stage intermediate results in the cluster's shared checkpoint folder.

A staged DataFrame survives executor loss, and later reads benefit from column pruning.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillmark.errors import ConfigurationError
from tillmark.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS_PER_FILE = 16

_application_folders: dict[str, str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to the temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = (
                Location(spark, get_shared_folder(spark))
                / f"tillmark_{uuid.uuid4().hex}"
            )
            folder.make_folder(remove_on_exit=True)
            _application_folders[app_id] = folder.uri
    return f"{_application_folders[app_id]}/{prefix}_{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Coalesce a result that is much smaller than its upstream shuffle to avoid small files.

    This adds no shuffle and keeps enough partitions to use every core.
    """
    spark = df.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_FILE
    )
    return df.coalesce(max(num_files, 2 * spark.sparkContext.defaultParallelism))


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return stage(df.observe(observation, *metric_cols)), observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection.

    Intended for a sequence of staged steps that never reuse an earlier step's shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
