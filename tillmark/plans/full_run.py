"""Resumable end-to-end pipeline from source files to segments, charts and exports."""

import os
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillmark.errors import ConfigurationError, IncompleteOutputError
from tillmark.plans import bi, charts, ingest, segmentation
from tillmark.plans.reporting import report
from tillmark.plans.resume import run_unless_finished
from tillmark.sources.locations import find_first_existing
from tillmark.sources.warehouse import LINES, SCORES, SEGMENTS, VALUES, Warehouse

CHART_MANIFEST = "manifests/charts"
EXPORT_MANIFEST = "manifests/bi_export"


class Stage(NamedTuple):
    """A pipeline job and its input and output datasets."""

    job: Callable[..., object]
    inputs: Sequence[str]
    outputs: Sequence[str]


def _run_clean_stage(warehouse: Warehouse) -> None:
    ingest.store_cleaned(warehouse, warehouse.read(ingest.RAW))


def _run_charts_stage(warehouse: Warehouse) -> None:
    manifest = charts.store_charts(warehouse)
    if failed := [
        row.dataset_name for row in manifest.filter("row_count IS NULL").collect()
    ]:
        raise IncompleteOutputError(f"the chart datasets {', '.join(failed)} failed")
    warehouse.replace(CHART_MANIFEST, manifest)


def _run_export_stage(warehouse: Warehouse) -> None:
    manifest = bi.export(warehouse)
    report("Exported datasets", manifest)
    warehouse.replace(EXPORT_MANIFEST, manifest)


READ_STAGE = "read"
_DOWNSTREAM_STAGES = {
    "clean": Stage(_run_clean_stage, [ingest.RAW], [ingest.CLEANED]),
    # VALUES is not listed as an output: a merge replaces it, which should not trigger a reload.
    "load": Stage(ingest.load, [ingest.CLEANED], [LINES]),
    "score": Stage(segmentation.store_scores, [VALUES], [SCORES]),
    "segment": Stage(segmentation.store_segments, [SCORES], [SEGMENTS]),
    "charts": Stage(_run_charts_stage, [LINES, SEGMENTS], [CHART_MANIFEST]),
    "export": Stage(_run_export_stage, [LINES, SEGMENTS], [EXPORT_MANIFEST]),
}
STAGE_NAMES = (READ_STAGE, *_DOWNSTREAM_STAGES)


def run_all(
    warehouse: Warehouse,
    inputs: Sequence[str | os.PathLike],
    *,
    discard_deliveries: bool = False,
) -> DataFrame:
    """Run every stage that has not completed for its current inputs, and return the segments."""
    for name in STAGE_NAMES:
        run_stage(warehouse, name, inputs, discard_deliveries=discard_deliveries)
    return warehouse.read(SEGMENTS)


def run_stage(
    warehouse: Warehouse,
    name: str,
    inputs: Sequence[str | os.PathLike] = (),
    *,
    again: bool = False,
    discard_deliveries: bool = False,
) -> bool:
    """Run a stage unless it has completed, and return whether it ran. `again` forces a rerun.

    Only the first stage needs `inputs`, the candidate source paths. If the source lines changed
    after deliveries were merged, the load fails unless `discard_deliveries` is set.
    """
    if name not in STAGE_NAMES:
        raise ConfigurationError(f"no stage {name}; there are {', '.join(STAGE_NAMES)}")
    if again:
        warehouse.note(name).write_text("")
    if name == READ_STAGE:
        source = find_first_existing(warehouse.spark, inputs)
        return run_unless_finished(
            warehouse,
            name,
            lambda: warehouse.replace(
                ingest.RAW, ingest.read_delivery(warehouse, [source.uri])
            ),
            [source.fingerprint()],
            [ingest.RAW],
        )
    stage = _DOWNSTREAM_STAGES[name]
    versions = [warehouse.version(dataset) for dataset in stage.inputs]
    options = (
        {"discard_deliveries": discard_deliveries} if stage.job is ingest.load else {}
    )
    job = partial(stage.job, warehouse, **options)
    return run_unless_finished(warehouse, name, job, versions, stage.outputs)
