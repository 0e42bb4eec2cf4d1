"""The table interface shared by all storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators.dedup import exclude_stored_rows
from tillstream.workspace import MeasuredFrame

# Optional boolean tombstone column in the input to ``upsert``. When true, the row's key is deleted.
REMOVED = "_removed"

BATCH_ID_COLUMN = "spark_batch_id"

# Batch id for rows written outside a stream. Streaming batch ids start at 0.
NO_BATCH_ID = -1

# Partition numbers wrap around at this limit, which bounds the size of any partition list.
_MAX_PARTITIONS = 16_384


@dataclass(frozen=True)
class Partitioning:
    """Range partitioning of a folder table by ``width`` values (or seconds) of ``column``. Unpartitioned by default."""

    column: str | None = None
    width: int = 1

    @classmethod
    def by_days(cls, column: str, days: int = 1) -> Partitioning:
        return cls(column, days * 24 * 3600)

    @classmethod
    def by_id(cls, column: str) -> Partitioning:
        """Partition by id range. Sequential ids tend to be active together, so they span few partitions."""
        return cls(column, 1 << 18)

    @classmethod
    def by_serial(cls, column: str) -> Partitioning:
        """Partition by serial number range, so that all appends go to the latest partitions."""
        return cls(column, 1 << 24)

    @property
    def number(self) -> Column:
        return F.expr(f"bigint({self.column or 0})")

    @property
    def name(self) -> Column:
        """Column expression for a row's partition name."""
        return F.pmod(
            F.call_function("div", self.number, F.lit(self.width)),
            F.lit(_MAX_PARTITIONS),
        ).cast("string")

    def names_between(self, first: int, last: int) -> set[str]:
        """Return the names of the partitions covering the values from ``first`` to ``last``, inclusive."""
        low, high = (
            abs(value) // self.width * (-1 if value < 0 else 1)
            for value in (first, last)
        )
        return {
            str(index % _MAX_PARTITIONS)
            for index in range(low, high + 1)[:_MAX_PARTITIONS]
        }


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and constraints.

    ``key`` is the primary key and ``also_unique`` is an independent unique key. The table populates
    ``serial`` (a unique number), ``load_time`` and, if the schema has it, ``spark_batch_id``.
    ``checks`` maps a column to its check constraint, and ``uuids`` lists the UUID columns.
    Folder tables are partitioned by ``partitioning`` and sorted by ``sort_by`` for point lookups.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    serial: str | None = None
    load_time: str | None = None
    checks: Mapping[str, str] = field(default_factory=dict)
    uuids: tuple[str, ...] = ()
    partitioning: Partitioning = Partitioning()
    sort_by: tuple[str, ...] = ()

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.key, self.also_unique) if key]


class Table(ABC):
    """A table with atomic writes. Each write returns the number of rows written."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def create(self) -> Table:
        """Create the table if it does not exist. An existing table is never modified."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows with the declared schema."""

    @abstractmethod
    def read_matching(self, lookup_keys: MeasuredFrame, *columns: str) -> DataFrame:
        """Return the current rows that match a row of ``lookup_keys`` on ``columns``."""

    @abstractmethod
    def append(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        """Append rows. The caller must ensure that their keys are new."""

    @abstractmethod
    def insert_new(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        """Insert rows read from a topic, ignoring conflicts so that replays are idempotent.

        Rows whose key or Kafka position is already stored are skipped first. The rest are deduplicated
        by key, keeping the row at the lowest position. ``df`` is evaluated more than once.
        """

    @abstractmethod
    def upsert(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        """Insert or replace rows by key, using null-safe equality. ``df`` must have one row per key."""

    @abstractmethod
    def replace(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> int:
        """Overwrite the entire table with ``df``."""

    @abstractmethod
    def stored_near(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return subsets of the stored positions and stored keys that include every conflict with ``df``."""

    def not_stored(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key and position are both absent from the table. ``df`` is evaluated more than once."""
        return exclude_stored_rows(df, *self.stored_near(df), self.spec.key)

    def refuses(self, text: Column) -> Column:
        """Return a non-null boolean column that is true where the table cannot store ``text`` unchanged."""
        return F.lit(False)

    def check_unique_keys(self) -> None:
        """Raise ``ValueError`` if the table contains duplicate keys."""
        df = self.read()
        duplicate_dfs = [
            df.groupBy(*key)
            .count()
            .where("count > 1")
            .select(F.to_json(F.struct(*key)).alias("key"))
            for key in self.spec.unique_keys
        ]
        count, example = (
            reduce(DataFrame.union, duplicate_dfs)
            .agg(F.count("key"), F.min("key"))
            .first()
        )
        if count:
            raise ValueError(
                f"{self.spec.name} holds {count} repeated keys, such as {example}"
            )


def add_load_metadata(
    df: DataFrame, spec: TableSpec, batch_id: int = NO_BATCH_ID
) -> DataFrame:
    """Add the batch id and load time, and conform column order and types to the table's schema.

    The serial number is assigned by the table, which tracks the last one used.
    """
    metadata_exprs = {
        BATCH_ID_COLUMN: str(batch_id),
        spec.load_time: "current_timestamp()",
    }
    columns = [
        f"CAST({metadata_exprs.get(column.name, column.name)} AS {column.dataType.simpleString()}) AS {column.name}"
        for column in spec.schema
        if column.name != spec.serial
    ]
    return df.selectExpr(
        *columns, f"{REMOVED if REMOVED in df.columns else 'false'} AS {REMOVED}"
    )
