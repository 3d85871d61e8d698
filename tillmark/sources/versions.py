"""Versioned dataset storage, so that replacing a dataset never modifies the version in use."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from tillmark.sources.locations import Location

# A long-running job prunes its own older versions. Versions from earlier runs are never deleted.
MAX_RETAINED_VERSIONS = 3

_MARK, _LABEL = "_COMPLETE", "_LABEL"
_written_by_this_run: dict[str, list[Location]] = defaultdict(list)


class VersionStore:
    """Manages version folders (`v000001`, `v000002`, ...). The latest committed one is current."""

    def __init__(self, folder: Location):
        self._folder = folder

    def exists(self) -> bool:
        return self._highest(_MARK) > 0

    def current(self) -> Location:
        """Return the current version's folder, or `v000000` if none has been committed."""
        return self._version(self._highest(_MARK))

    @contextmanager
    def writing(self, label: str = "") -> Iterator[Location]:
        """Yield a new version folder and commit it with `label` only if the block succeeds."""
        version = self._version(self._highest() + 1)
        yield version
        if label:
            (version / _LABEL).write_text(label)
        (version / _MARK).write_text("")
        written_versions = _written_by_this_run[self._folder.uri]
        written_versions.append(version)
        if len(written_versions) > MAX_RETAINED_VERSIONS:
            written_versions.pop(0).remove()

    def _version(self, number: int) -> Location:
        return self._folder / f"v{number:06}"

    def _highest(self, marker: str = "") -> int:
        paths = (
            match.uri.split("/") for match in self._folder.matching(f"v[0-9]*/{marker}")
        )
        return max((int(path[-2 if marker else -1][1:]) for path in paths), default=0)


def read_version_label(version: Location) -> str:
    """Return the version's label, or an empty string if it has none."""
    return (version / _LABEL).read_text()
