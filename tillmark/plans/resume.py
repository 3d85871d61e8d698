"""Resume an interrupted run by skipping completed steps."""

import logging
from collections.abc import Callable, Sequence

from tillmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_unless_finished(
    warehouse: Warehouse,
    name: str,
    step: Callable[[], object],
    input_versions: Sequence[str],
    outputs: Sequence[str],
) -> bool:
    """Run a step unless it completed on the same inputs and its outputs have not been overwritten.

    Return whether it ran. The completion marker is written last, so an interrupted step is rerun.
    """

    def serialize_state() -> str:
        return "\n".join([name, *input_versions, *map(warehouse.origin, outputs)])

    completion_marker = warehouse.note(name)
    if (
        all(map(warehouse.has, outputs))
        and completion_marker.read_text() == serialize_state()
    ):
        log.info("%s is already finished", name)
        return False
    completion_marker.write_text("")
    step()
    completion_marker.write_text(serialize_state())
    return True
