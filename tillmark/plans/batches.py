"""Write batches of datasets derived from the same warehouse snapshot."""

import logging
import threading
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillmark.operators import sales
from tillmark.session import run_concurrently
from tillmark.sources.warehouse import LINES, SEGMENTS, VALUES, Warehouse

log = logging.getLogger(__name__)


class Snapshot:
    """Warehouse tables, each loaded lazily on first access and then reused."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.lines = _memoize(lambda: warehouse.read(LINES))
        self.values = _memoize(lambda: warehouse.read(VALUES))
        self.segments = _memoize(lambda: warehouse.read(SEGMENTS))
        # Reports that do not need product detail share a single scan of the lines.
        self.orders = _memoize(lambda: sales.materialize_orders(self.lines()))

    @classmethod
    def of_segmented(cls, warehouse: Warehouse) -> "Snapshot":
        """Create a snapshot, failing fast if the lines or segments table is missing."""
        snapshot = cls(warehouse)
        snapshot.lines()
        snapshot.segments()
        return snapshot


DatasetBuilder = Callable[[Snapshot], DataFrame]


def store_datasets(
    snapshot: Snapshot, folder: str, builders: Mapping[str, DatasetBuilder]
) -> dict[str, int | None]:
    """Write the datasets concurrently and return their row counts, with None for failures."""

    def write_dataset(name: str, builder: DatasetBuilder) -> int | None:
        try:
            return snapshot.warehouse.replace(f"{folder}/{name}", builder(snapshot))
        except Exception:
            log.exception("%s/%s failed; going on with the rest", folder, name)
            return None

    steps = (
        partial(write_dataset, name, builder) for name, builder in builders.items()
    )
    return dict(zip(builders, run_concurrently(snapshot.warehouse.spark, *steps)))


def _memoize(load_table: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Cache the first result of `load_table`, blocking other threads until it is available."""
    lock, cache = threading.Lock(), []

    def get_table() -> DataFrame:
        with lock:
            if not cache:
                cache.append(load_table())
        return cache[0]

    return get_table
