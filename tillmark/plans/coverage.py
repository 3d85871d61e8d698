"""Track which loads of the lines table have been applied to a derived table."""

from pyspark.sql import DataFrame

from tillmark.sources import catalog
from tillmark.sources.warehouse import Warehouse


class HighWaterMark:
    """The high-water mark of one derived table.

    Create it before reading the lines. The mark is stored as the table's version label, so both
    are updated atomically.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse, self._name = warehouse, name
        self._origin = warehouse.lines.origin()
        self._last_load = warehouse.lines.last_load()

    def last_load(self) -> int | None:
        """Return the last applied load, or None if the table or lines have since been replaced."""
        origin, _, load_no = self._warehouse.label(self._name).rpartition("\n")
        return int(load_no) if origin == self._origin else None

    def is_current(self) -> bool:
        """Return whether every load has been applied to the table."""
        return self.last_load() == self._last_load

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and set its mark to the latest load as of this object's creation."""
        self._warehouse.replace(self._name, df, f"{self._origin}\n{self._last_load}")
        catalog.refresh_table(self._warehouse, self._name)
        return self._warehouse.read(self._name)
