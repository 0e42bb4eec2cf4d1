"""A point-in-time snapshot of the topic and tables, each stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.files import HadoopFileSystem
from tillstream.schemas import PENDING_EVENT_SCHEMA
from tillstream.sources.topics import FolderTopic
from tillstream.tables import FolderTable, TableSpec, specs
from tillstream.workspace import create_run_folder

TOPIC_FILE = "order_topic"
KIOSK_FILE = "kiosk_topic"
PENDING_FILE = "pending_order_events"


@dataclass(frozen=True)
class Snapshot:
    """Reads the snapshot in ``folder`` with the declared schemas.

    A snapshot is read-only. Jobs that run on it write to its ``scratch`` folder, which is under
    the shared checkpoint folder and exists for the lifetime of the application.
    """

    spark: SparkSession
    folder: str

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path_of(TOPIC_FILE))

    @property
    def messages(self) -> DataFrame:
        return self.topic.read()

    @property
    def kiosk_messages(self) -> DataFrame:
        """Messages from a second topic, whose producers are subject to clock skew."""
        return FolderTopic(self.spark, self.path_of(KIOSK_FILE)).read()

    @property
    def raw(self) -> DataFrame:
        return self.read(specs.RAW_EVENTS)

    @property
    def log(self) -> DataFrame:
        return self.read(specs.EVENT_LOG)

    @property
    def mart(self) -> DataFrame:
        return self.read(specs.MINUTE_SALES)

    @property
    def commits(self) -> DataFrame:
        return self.read(specs.OFFSET_COMMITS)

    @property
    def pending(self) -> DataFrame:
        return self._read(PENDING_FILE, PENDING_EVENT_SCHEMA)

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self._read(spec.name, spec.schema)

    @cached_property
    def scratch(self) -> str:
        return create_run_folder(self.spark)

    @property
    def checkpoint(self) -> str:
        return f"{self.scratch}/checkpoint"

    def copy_of(self, spec: TableSpec) -> FolderTable:
        """Return a writable copy of a snapshot table, or an empty table if it is not in the snapshot."""
        path = self.path_of(spec.name)
        if not HadoopFileSystem(self.spark, path).exists(path):
            return self.new_table(spec)
        return self._scratch_table(spec).create_from(path)

    def new_table(self, spec: TableSpec) -> FolderTable:
        return self._scratch_table(spec).create()

    def new_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.scratch}/topic").create()

    def _scratch_table(self, spec: TableSpec) -> FolderTable:
        return FolderTable(self.spark, f"{self.scratch}/{spec.name}", spec)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(name))
