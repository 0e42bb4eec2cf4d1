"""A table stored as partitioned Parquet in a folder.

Each write runs one Spark job into a new subfolder of ``data``, then publishes a commit marker. Appends add
files to their partitions, and upserts rewrite the affected partitions (copy-on-write). Reads are plain scans.
"""

from __future__ import annotations

import dataclasses
import time
from collections import deque
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.files import HadoopFileSystem, FolderAllocator
from tillstream.operators.dedup import lowest_position, deduplicate_new_rows
from tillstream.operators.joins import equi_join
from tillstream.session import shuffle_partitions
from tillstream.tables.base import (
    NO_BATCH_ID,
    REMOVED,
    Table,
    TableSpec,
    add_load_metadata,
)
from tillstream.tables.marker import CommitMarker, CommitLog
from tillstream.tables.stored_keys import StoredKeyIndex
from tillstream.workspace import MeasuredFrame, cached

# A stream adds one folder per batch. A partition's small folders are compacted once it has this many.
MAX_SMALL_FOLDERS = 24
_SMALL_FOLDER_BYTES = 64 * 1024 * 1024

# How long a folder stays available to readers after the table stops referencing it.
RETENTION_SECONDS = 3600

_PARTITION_COLUMN = "part"

# The commit marker already signals a complete write, so _SUCCESS files are unnecessary.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Parquet readers skip pages using min/max statistics, so small pages make lookups cheap.
_SORTED_WRITE_OPTIONS = {
    **_WRITE_OPTIONS,
    "parquet.page.row.count.limit": "200",
    "parquet.columnindex.truncate.length": "12",
    "parquet.enable.dictionary": "false",
}

# The bits of ``monotonically_increasing_id`` that hold the row index within a task.
_ROW_INDEX_MASK = 2**33 - 1


class FolderTable(Table):
    """A Parquet table stored at ``path``. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, spec)
        self.path = path.rstrip("/")
        self._files = FolderAllocator(spark, f"{self.path}/data")
        self._markers = CommitLog(spark, f"{self.path}/_markers")
        self._retired: deque[tuple[float, str]] = deque()

    @property
    def version(self) -> int:
        """The current version, incremented by every write that changes the table; -1 if the table does not exist."""
        return self._markers.current().version

    def create(self) -> FolderTable:
        if self.version < 0:
            if self._files.names(f"{self.path}/data"):
                raise ValueError(
                    f"{self.path} holds data but no marker, so it is not a table that can be opened"
                )
            self._markers.publish(CommitMarker(version=0))
        return self

    def create_from(self, parquet_path: str) -> FolderTable:
        """Create the table as a shallow clone of existing Parquet data, unless it already exists.

        The source files are never modified. They are read in place, so they must remain until the first
        upsert or ``compact`` has rewritten their rows into the table's partitions.
        """
        if self.version < 0:
            source_path = HadoopFileSystem(self.spark, parquet_path).absolute(
                parquet_path
            )
            self._markers.publish(
                CommitMarker(version=0, original=source_path, last_serial=None)
            )
        return self

    def read(self) -> DataFrame:
        return self._rows(self._markers.current())

    def read_partitions(self, names: Collection[str]) -> DataFrame:
        return self._rows(self._markers.current(), names)

    def read_matching(self, lookup_keys: MeasuredFrame, *columns: str) -> DataFrame:
        """Return matching rows, pruning by partition and minimum value if ``columns`` includes the partition column."""
        current = self._markers.current()
        partitioning = self.spec.partitioning
        if current.is_empty or partitioning.column not in columns:
            df = self._rows(current)
        else:
            names, min_value = lookup_keys.frame.agg(
                F.collect_set(partitioning.name), F.min(partitioning.number)
            ).first()
            lower_bound = F.lit(min_value).cast(
                self.spec.schema[partitioning.column].dataType
            )
            df = self._rows(current, names).where(
                F.col(partitioning.column) >= lower_bound
            )
        return df.join(
            lookup_keys.for_join(*columns), list(columns), "left_semi"
        ).select(*self.spec.schema.names)

    def read_added(self, after_serial: int) -> DataFrame:
        """Return rows with a serial number above ``after_serial``, scanning only the partitions that can hold them."""
        current = self._markers.current()
        partitions = self.spec.partitioning.names_between(
            after_serial, current.last_serial or after_serial
        )
        return self._rows(current, partitions).where(
            F.col(self.spec.serial) > after_serial
        )

    def append(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        current = self._markers.current()
        rows_written = self._commit(
            current, _drop_tombstones(self._stamped(current, df, batch_id))
        )
        self._merge_small_folders(current)
        return rows_written

    def stored_near(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self._stored_keys.near(df)

    def new_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``insert_new`` would insert."""
        if self._markers.current().is_empty:
            return lowest_position(df, self.spec.key)
        positions_df, keys_df = self.stored_near(df)
        return deduplicate_new_rows(
            df, positions_df, self.spec.key, stored_keys=keys_df
        )

    def not_stored(self, df: DataFrame) -> DataFrame:
        return df if self._markers.current().is_empty else super().not_stored(df)

    def insert_new(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        self._stored_keys.catch_up_if_due()
        return self.append(self.new_rows(df), batch_id)

    def upsert(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        current = self._markers.current()
        key = self.spec.key
        if current.is_empty:
            return self.append(df, batch_id)
        partitioning = self.spec.partitioning
        null_safe = any(self.spec.schema[name].nullable for name in key)
        with cached(
            self._stamped(current, df, batch_id),
            partitions=F.collect_set(partitioning.name),
        ) as changes:
            if not changes.rows:
                return 0
            affected_partitions = changes.figures["partitions"]
            if partitioning.column not in (None, *key):
                matched_df = equi_join(
                    self._rows(current),
                    changes.for_join(*key),
                    key,
                    "left_semi",
                    null_safe,
                )
                affected_partitions = matched_df.agg(
                    F.collect_set(partitioning.name)
                ).first()[0]
            unchanged_df = equi_join(
                self._rows(current, affected_partitions),
                changes.for_join(*key),
                key,
                "left_anti",
                null_safe,
            )
            merged_df = unchanged_df.unionByName(_drop_tombstones(changes.frame))
            self._commit(
                dataclasses.replace(current, original=None),
                merged_df,
                replaced=current.folders(affected_partitions),
            )
        return changes.rows

    def replace(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        current = self._markers.current()
        prepared_df = _drop_tombstones(self._stamped(current, df, batch_id))
        return self._commit(
            dataclasses.replace(current, original=None),
            prepared_df,
            replaced=current.folders(),
        )

    def compact(self) -> None:
        """Rewrite each partition that spans multiple folders, and rebuild the key index."""
        current = self._markers.current()
        fragmented = [
            name
            for name, folders in current.partitions.items()
            if len(folders) > 1 or current.original
        ]
        if fragmented or current.original:
            df = self._rows(current, fragmented)
            self._commit(
                dataclasses.replace(current, original=None),
                df,
                current.folders(fragmented),
                same_rows=True,
            )
        self._stored_keys.rebuild()

    def unused_folders(self) -> list[str]:
        """Return the data folders that the current version does not reference.

        A writer only cleans up its own folders, so orphans from earlier runs are listed here for
        an operator to delete while no job is using the table.
        """
        in_use = set(self._markers.current().folders())
        data_path = f"{self.path}/data"
        list_dir = self._files.names
        folders = [
            f"{write_id}/{partition}"
            for write_id in list_dir(data_path)
            for partition in list_dir(f"{data_path}/{write_id}")
        ]
        return [f"{data_path}/{folder}" for folder in folders if folder not in in_use]

    @cached_property
    def _stored_keys(self) -> StoredKeyIndex:
        return StoredKeyIndex(
            self, lambda spec: FolderTable(self.spark, f"{self.path}/{spec.name}", spec)
        )

    def _rows(
        self, marker: CommitMarker, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self._scan(marker.folders(partitions), marker.original)

    def _scan(self, folders: Collection[str], original: str | None = None) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders] + (
            [original] if original else []
        )
        if not paths:
            nulls = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.spec.schema
            ]
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
        return self.spark.read.schema(self.spec.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stamped(
        self, current: CommitMarker, df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Add load metadata and serial numbers. Each of n tasks uses every n-th number, avoiding coordination."""
        prepared_df = add_load_metadata(df, self.spec, batch_id)
        serial_column = self.spec.serial
        if serial_column is None:
            return prepared_df
        last_serial = current.last_serial
        if last_serial is None:
            last_serial = self._rows(current).agg(F.max(serial_column)).first()[0] or 0
        num_tasks = max(
            shuffle_partitions(self.spark), self.spark.sparkContext.defaultParallelism
        )
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        return prepared_df.coalesce(num_tasks).withColumn(
            serial_column,
            row_index * num_tasks + F.spark_partition_id() + (last_serial + 1),
        )

    def _commit(
        self,
        current: CommitMarker,
        df: DataFrame,
        replaced: Collection[str] | None = None,
        same_rows: bool = False,
    ) -> int:
        """Write ``df`` and commit a new version that supersedes the ``replaced`` folders, if any."""
        write_id = self._files.new_name()
        rows_written, last_serial = self._write(
            df, f"{self.path}/data/{write_id}", regroup=replaced is not None
        )
        obsolete = set(replaced or ())
        partitions = {
            name: [f for f in folders if f not in obsolete]
            for name, folders in current.partitions.items()
        }
        for folder in self._files.names(f"{self.path}/data/{write_id}"):
            partitions.setdefault(
                folder.removeprefix(f"{_PARTITION_COLUMN}="), []
            ).append(f"{write_id}/{folder}")
        if not rows_written:
            self._files.discard(write_id)
        if replaced is not None and not same_rows:
            self._stored_keys.forget()
        if rows_written or replaced is not None:
            serials = [
                serial
                for serial in (current.last_serial, last_serial)
                if serial is not None
            ]
            non_empty = {
                name: folders for name, folders in partitions.items() if folders
            }
            self._markers.publish(
                CommitMarker(
                    current.version + 1,
                    non_empty,
                    current.original,
                    max(serials, default=None),
                )
            )
            self._retire(obsolete)
        return rows_written

    def _write(
        self, df: DataFrame, folder: str, regroup: bool
    ) -> tuple[int, int | None]:
        """Write one subfolder per partition, and return the row count and maximum serial number."""
        spec, observation = self.spec, Observation()
        df = df.withColumn(_PARTITION_COLUMN, spec.partitioning.name)
        if spec.sort_by:
            df = df.orderBy(_PARTITION_COLUMN, *spec.sort_by)
        elif regroup or spec.partitioning.column not in (None, spec.serial):
            # Rebalancing keeps the file count per partition low while still splitting skewed ones across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df = df.observe(
            observation,
            F.expr("count(1) AS written"),
            F.expr(f"max({spec.serial or '0L'}) AS serial"),
        )
        options = _SORTED_WRITE_OPTIONS if spec.sort_by else _WRITE_OPTIONS
        df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(folder)
        return observation.get["written"], observation.get["serial"]

    def _retire(self, folders: Collection[str]) -> None:
        """Mark ``folders`` as obsolete, and delete this writer's obsolete folders whose retention has expired."""
        now = time.monotonic()
        self._retired.extend((now, folder) for folder in folders)
        while self._retired and now - self._retired[0][0] >= RETENTION_SECONDS:
            self._files.discard(self._retired.popleft()[1])

    def _merge_small_folders(self, before: CommitMarker) -> None:
        """Compact a partition's small folders whenever its folder count reaches a multiple of ``MAX_SMALL_FOLDERS``."""
        current = self._markers.current()
        small_folders = []
        for name, folders in current.partitions.items():
            if len(
                folders
            ) % MAX_SMALL_FOLDERS == 0 and folders != before.partitions.get(name):
                small_folders += [
                    f
                    for f in folders
                    if self._files.size(f"{self.path}/data/{f}") < _SMALL_FOLDER_BYTES
                ]
        if len(small_folders) > 1:
            self._commit(
                current,
                self._scan(small_folders),
                replaced=small_folders,
                same_rows=True,
            )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {REMOVED}").drop(REMOVED)
