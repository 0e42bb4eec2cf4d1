"""Look up stored IDs and Kafka positions that a batch may duplicate, without a full scan of the event table.

Two index tables are stored alongside the event table and updated every few batches: one holds the event
IDs, sorted and partitioned by first digit, and the other the highest offset per topic partition. They cover
rows up to a given serial number, and the few newer rows are read from the event table itself. Lookups are
therefore exact regardless of how old a stored event is or how far the index lags behind.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.literals import text_literal
from tillstream.operators.positions import get_offset_ranges, filter_to_offset_ranges
from tillstream.schemas import INT, LONG, TOPIC_PARTITION_KEY, TEXT, build_schema
from tillstream.session import MAX_PUSHDOWN_VALUES
from tillstream.tables.base import Partitioning, TableSpec

if TYPE_CHECKING:
    from tillstream.tables.folder import FolderTable

# Number of writes to the event table between index updates.
CATCH_UP_WRITES = 16

# Maximum number of IDs pushed down to the Parquet reader: its pushdown limit for each of the 16 hex prefixes.
_MAX_PUSHDOWN_IDS = 16 * MAX_PUSHDOWN_VALUES

_STORED_IDS = TableSpec(
    "stored_ids",
    build_schema({"event_id": TEXT, "prefix": LONG}),
    partitioning=Partitioning("prefix"),
    sort_by=("event_id",),
)
_STORED_OFFSETS = TableSpec(
    "stored_offsets",
    build_schema(
        {
            "kafka_topic": TEXT,
            "kafka_partition": INT,
            "last_offset": LONG,
            "serial": LONG,
            "version": LONG,
        }
    ),
)


@dataclass(frozen=True)
class _IndexCoverage:
    """The event table ``version``, highest ``serial`` and last offsets covered by the index tables."""

    version: int
    serial: int
    last_offsets: Mapping[tuple[str, int], int]


class StoredKeyIndex:
    """Key index for ``table``. Falls back to a scan unless it is keyed by event ID and partitioned by serial number."""

    def __init__(
        self, table: FolderTable, open_index_table: Callable[[TableSpec], FolderTable]
    ):
        spec = table.spec
        self._table = table
        self._ids = open_index_table(_STORED_IDS)
        self._offsets = open_index_table(_STORED_OFFSETS)
        self._is_followed = (
            spec.key == ("event_id",)
            and spec.serial
            and spec.serial == spec.partitioning.column
        )
        self._known: tuple[int, _IndexCoverage | None] = -1, None

    def near(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate stored positions and keys, including all those that also appear in ``batch_df``."""
        # Safe to collect: one range per topic partition, just as a stream tracks one offset for each.
        offset_ranges = get_offset_ranges(batch_df).collect()
        coverage = self._reach()
        if coverage is None:
            stored_df = self._table.read()
            return (
                filter_to_offset_ranges(stored_df, batch_df, offset_ranges),
                stored_df,
            )
        unindexed_df = self._table.read_added(coverage.serial)
        overlaps_index = any(
            r.first_offset <= coverage.last_offsets.get(r[:2], -math.inf)
            for r in offset_ranges
        )
        positions_df = filter_to_offset_ranges(
            self._table.read() if overlaps_index else unindexed_df,
            batch_df,
            offset_ranges,
        )
        return positions_df, self._listed_ids(batch_df).union(
            unindexed_df.select("event_id")
        )

    def catch_up_if_due(self) -> None:
        coverage = self._reach()
        if (
            self._is_followed
            and self._table.version
            >= (coverage.version if coverage else 0) + CATCH_UP_WRITES
        ):
            self._catch_up(coverage)

    def rebuild(self) -> None:
        """Rebuild the index with all IDs in one sorted sequence of files, so a point lookup reads a single page."""
        if self._is_followed:
            self._catch_up(None)

    def forget(self) -> None:
        """Invalidate the index. Must be called before rows are removed from the table."""
        if self._reach():
            self._offsets.replace(self._offsets.read().limit(0))

    def _catch_up(self, reach: _IndexCoverage | None) -> None:
        """Update the ID index, then the offsets. A failure in between only causes harmless duplicate IDs on retry."""
        version = self._table.version
        events_df = (
            self._table.read_added(reach.serial) if reach else self._table.read()
        )
        (self._ids.append if reach else self._ids.replace)(
            _select_ids_with_prefix(events_df)
        )
        offsets_df = events_df.selectExpr(
            *TOPIC_PARTITION_KEY,
            "kafka_offset AS last_offset",
            f"{self._table.spec.serial} AS serial",
        )
        if reach:
            offsets_df = offsets_df.union(
                self._offsets.read().select(*offsets_df.columns)
            )
        max_offsets_df = offsets_df.groupBy(*TOPIC_PARTITION_KEY).agg(
            *(F.max(name).alias(name) for name in ("last_offset", "serial"))
        )
        self._offsets.replace(max_offsets_df.withColumn("version", F.lit(version)))

    def _listed_ids(self, batch_df: DataFrame) -> DataFrame:
        """Read the index partitions for the batch's IDs, filtered to those IDs. Above the pushdown limit, read all IDs."""
        lookup_ids = _select_ids_with_prefix(batch_df).take(_MAX_PUSHDOWN_IDS + 1)
        if len(lookup_ids) > _MAX_PUSHDOWN_IDS:
            return self._ids.read().select("event_id")
        literals_by_prefix = defaultdict(list)
        for event_id, prefix in lookup_ids:
            literals_by_prefix[str(prefix)].append(text_literal(event_id))
        matched_df = self._ids.read_partitions([])
        for prefix, literals in literals_by_prefix.items():
            matched_df = matched_df.union(
                self._ids.read_partitions([prefix]).where(
                    f"event_id IN ({', '.join(literals)})"
                )
            )
        return matched_df.select("event_id")

    def _reach(self) -> _IndexCoverage | None:
        version = self._offsets.version if self._is_followed else -1
        if version != self._known[0]:
            rows = self._offsets.read().collect()
            offsets = {
                (row.kafka_topic, row.kafka_partition): row.last_offset for row in rows
            }
            self._known = version, (
                _IndexCoverage(
                    rows[0].version, max(row.serial for row in rows), offsets
                )
                if rows
                else None
            )
        return self._known[1]


def _select_ids_with_prefix(df: DataFrame) -> DataFrame:
    return df.selectExpr("event_id", "bigint(ascii(event_id)) AS prefix")
