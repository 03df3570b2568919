"""Track the files written by a run, which are the only ones it is allowed to delete."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from stemwood.sources.files import file_sizes, is_marker, locate, qualify_path

_active_tracker: ContextVar["OwnFiles | None"] = ContextVar("recording", default=None)


class OwnFiles:
    """Tracks the table versions and outputs that a run writes inside a `recording` block.

    State is kept in memory only, so a later run cannot claim ownership of these files.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._names: dict[str, set[str]] = {}

    @contextmanager
    def recording(self) -> Iterator["OwnFiles"]:
        """Track the files written by jobs within this context."""
        token = _active_tracker.set(self)
        try:
            yield self
        finally:
            _active_tracker.reset(token)

    @staticmethod
    def note_written(folder: str) -> None:
        """Register a newly written directory with the active tracker, if any."""
        if tracker := _active_tracker.get():
            tracker._names[qualify_path(tracker._spark, folder)] = set(
                file_sizes(tracker._spark, folder)
            )

    @staticmethod
    def note_moved(source: str, destination: str) -> None:
        """Update the path of a moved directory in the active tracker, if any."""
        if (tracker := _active_tracker.get()) and (
            old_path := qualify_path(tracker._spark, source)
        ) in tracker._names:
            tracker._names[qualify_path(tracker._spark, destination)] = (
                tracker._names.pop(old_path)
            )

    def remove_from(self, folder: str, keep_markers: bool = False) -> None:
        """Delete this run's files from a tracked directory, then the directory if it is empty.

        Markers are deleted first, so an interrupted cleanup cannot leave a partial directory
        that looks complete.
        """
        folder = qualify_path(self._spark, folder)
        if folder not in self._names:
            return
        names, (file_system, path) = self._names[folder], locate(self._spark, folder)
        for name in sorted(names, key=is_marker, reverse=True):
            if not (keep_markers and is_marker(name)):
                file_system.delete(path.suffix(f"/{name}"), False)
                names.remove(name)
        if not names:
            del self._names[folder]
            if not len(file_system.listStatus(path)):
                file_system.delete(path, False)
