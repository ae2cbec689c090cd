"""A directory whose contents are replaced atomically."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from ledgerloom.storage.folders import SharedPath

_VERSION_PREFIX = "_version-"


@dataclass(frozen=True)
class DoubleBufferedFolder:
    """Two alternating sibling directories, with an empty marker file that identifies the active one.

    Writes go to the inactive directory, and the marker is updated only on success. A failed write
    leaves the active data intact, and data files are never renamed. Concurrent writers are not supported.
    """

    folder: SharedPath

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        markers = [
            name for name in self.folder.names() if name.startswith(_VERSION_PREFIX)
        ]
        return max(
            (int(name.removeprefix(_VERSION_PREFIX)) for name in markers), default=0
        )

    def current(self) -> SharedPath:
        """Return the active directory."""
        return self._side(self.version())

    @contextmanager
    def replacing(self) -> Iterator[SharedPath]:
        """Yield the inactive directory to overwrite, and make it active if the block succeeds."""
        version = self.version()
        yield self._side(version + 1)
        marker = self.folder / f"{_VERSION_PREFIX}{version + 1}"
        if version:
            (self.folder / f"{_VERSION_PREFIX}{version}").move_to(marker)
        else:
            marker.touch()

    def _side(self, version: int) -> SharedPath:
        return self.folder / ("odd" if version % 2 else "even")
