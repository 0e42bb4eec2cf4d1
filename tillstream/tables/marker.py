"""Commit markers that record which Parquet folders make up a table.

Plain Parquet has no transactions, so Spark writes to a new folder that becomes visible only once a small
JSON manifest lists it. Failed writes are never committed, and data being read is never overwritten.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tillstream.files import FolderAllocator

# Retain a few old markers, since a reader may have listed one but not opened it yet.
_MAX_RETAINED_MARKERS = 8


@dataclass(frozen=True)
class CommitMarker:
    """A table snapshot: each partition's folders, plus any external data (``original``) the table was created from.

    ``last_serial`` is the highest serial number assigned, or ``None`` if it must be computed from the data.
    """

    version: int = -1
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    original: str | None = None
    last_serial: int | None = 0

    @property
    def is_empty(self) -> bool:
        return not self.partitions and not self.original

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        names = self.partitions if partitions is None else partitions
        return [folder for name in names for folder in self.partitions.get(name, ())]


class CommitLog:
    """A table's versioned commit markers. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = FolderAllocator(spark, path)
        self._path = path
        self._known = CommitMarker()
        self._written: deque[str] = deque()

    def current(self) -> CommitMarker:
        """Return the latest marker, or an empty marker with version -1 if there is none."""
        version = max(
            (int(name) for name in self._files.names(self._path) if name.isdigit()),
            default=-1,
        )
        if version != self._known.version:
            self._known = CommitMarker(
                **json.loads(self._files.read_text(f"{self._path}/{version}"))
            )
        return self._known

    def publish(self, marker: CommitMarker) -> None:
        """Commit ``marker`` as the next version. Raise ``FileExistsError`` if another writer committed first."""
        if self.current().version >= marker.version:
            raise FileExistsError(f"{self._path}/{marker.version}")
        self._files.write_own_text(str(marker.version), json.dumps(asdict(marker)))
        self._known = marker
        self._written.append(str(marker.version))
        if len(self._written) > _MAX_RETAINED_MARKERS:
            self._files.discard(self._written.popleft())
