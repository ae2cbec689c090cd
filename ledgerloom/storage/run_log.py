"""A durable log of the tables that a run has completed."""

from ledgerloom.storage.folders import SharedPath

_ATTEMPT_PREFIX = "attempt-"


class RunLog:
    """Tracks one attempt of a run. Reopening the same directory starts the next attempt.

    A table is complete only once its success marker exists, and the marker is written after the
    table's own commit. Files left by an interrupted write do not indicate completion.
    """

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder
        self.attempt = max(self._attempts(), default=0) + 1
        self._markers(self.attempt).make_folder()

    def record(self, table: str) -> None:
        """Mark `table` as completed by this attempt."""
        (self._markers(self.attempt) / table).touch()

    def finished(self) -> dict[str, int]:
        """Return a mapping from each completed table to the attempt that completed it."""
        return {
            table: attempt
            for attempt in self._attempts()
            for table in self._markers(attempt).names()
        }

    def _attempts(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(_ATTEMPT_PREFIX))
            for name in names
            if name.startswith(_ATTEMPT_PREFIX)
        )

    def _markers(self, attempt: int) -> SharedPath:
        return self.folder / f"{_ATTEMPT_PREFIX}{attempt}"
