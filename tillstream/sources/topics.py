"""Topics of order messages, backed interchangeably by Kafka or a folder of Parquet files."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import HadoopFileSystem
from tillstream.operators.ordered import SortedGroups
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.parquet import spread
from tillstream.workspace import MeasuredFrame, create_run_folder

DEFAULT_TOPIC = "order-events"

# The columns of Spark's Kafka source, in MESSAGE_SCHEMA order.
_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)
_KAFKA_EARLIEST = -2


class Topic(ABC):
    """A source and sink for messages that conform to ``MESSAGE_SCHEMA``."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def publish(self, records: DataFrame, order: Sequence[str] = ()) -> None:
        """Append ``msg_key`` and ``msg_value`` records, partitioned by key, with offsets increasing by ``order``."""

    @abstractmethod
    def unlimited(self) -> Topic:
        """Return this topic without a batch size limit. Required for any stream that detects late data.

        A limit splits a backlog into batches that are not in time order, so each would make the next look late.
        """

    @abstractmethod
    def _subscribe(self, start_offsets: MeasuredFrame | None) -> DataFrame:
        """Return a stream that begins at or before ``start_offsets``."""

    def read_stream(self, start_offsets: MeasuredFrame | None = None) -> DataFrame:
        """Read the messages as a stream, from the earliest offset by default.

        ``start_offsets`` may specify a ``next_offset`` to start from per ``kafka_topic`` and ``kafka_partition``.
        """
        messages = self._subscribe(start_offsets)
        if start_offsets is None:
            return messages
        offsets = start_offsets.for_join(
            "kafka_topic", "kafka_partition", "next_offset"
        )
        join_expr = F.expr(
            "msg_topic = kafka_topic AND msg_partition = kafka_partition"
        )
        unread = messages.join(offsets, join_expr, "left").where(
            "next_offset IS NULL OR msg_offset >= next_offset"
        )
        return unread.select(*MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, for example ``kafka.security.protocol``. If ``partitions`` is
    set, a stream seeks directly to its starting offsets instead of scanning up to them.
    """

    spark: SparkSession
    brokers: str
    name: str = DEFAULT_TOPIC
    partitions: int | None = None
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    connector: ClassVar[str] = "kafka"

    def read(self) -> DataFrame:
        return _from_kafka(
            self.spark.read.format(self.connector).load(**self.read_options())
        )

    def publish(self, records: DataFrame, order: Sequence[str] = ()) -> None:
        for batch in (
            _split_into_ordered_batches(records, order) if order else [records]
        ):
            messages = batch.selectExpr("msg_key AS key", "msg_value AS value")
            messages.write.format(self.connector).save(
                mode="append", **self.write_options()
            )

    def unlimited(self) -> KafkaTopic:
        return replace(self, max_messages_per_batch=None)

    def read_options(
        self, start_offsets: MeasuredFrame | None = None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split the offset range of a hot partition across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        if start_offsets is not None and self.partitions:
            options["startingOffsets"] = json.dumps(
                {self.name: self._starting_offsets(start_offsets)}
            )
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        producer_options = {
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.enable.idempotence": "true",
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **producer_options,
            **self.options,
        }

    def _subscribe(self, start_offsets: MeasuredFrame | None) -> DataFrame:
        return _from_kafka(
            self.spark.readStream.format(self.connector).load(
                **self.read_options(start_offsets)
            )
        )

    def _starting_offsets(self, offsets: MeasuredFrame) -> dict[int, int]:
        """Return a starting offset for every partition of the topic, as the connector requires."""
        df = offsets.frame.where(
            (F.col("kafka_topic") == self.name)
            & (F.col("kafka_partition") < self.partitions)
        )
        committed = {row.kafka_partition: row.next_offset for row in df.collect()}
        return {
            partition: committed.get(partition, _KAFKA_EARLIEST)
            for partition in range(self.partitions)
        }


def _split_into_ordered_batches(
    records: DataFrame, order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield sorted batches to publish sequentially. Within a batch, no task holds more than one slice of any key.

    The broker assigns offsets on arrival, so per-key ordering requires one producer per key at a time.
    The first batch contains all non-skewed keys in full; each later batch holds the next slice of the hot keys.
    """
    spark = records.sparkSession
    folder = f"{create_run_folder(spark)}/turns"
    SortedGroups.of(records, ["msg_key"], order).with_slice_number(
        "turn"
    ).write.partitionBy("turn").parquet(folder)
    names = HadoopFileSystem(spark, folder).names(folder)
    for batch_index in sorted(
        int(name.removeprefix("turn=")) for name in names if name.startswith("turn=")
    ):
        batch = spark.read.schema(records.schema).parquet(
            f"{folder}/turn={batch_index}"
        )
        yield batch.repartition("msg_key").sortWithinPartitions(*order)


def _from_kafka(records: DataFrame) -> DataFrame:
    return records.select(*_KAFKA_COLUMNS).toDF(*MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a Parquet folder or single file at ``path``. Concurrent publishers are not supported.

    ``name`` and ``partitions`` apply to newly published messages.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 16
    max_files_per_batch: int | None = None

    def create(self) -> FolderTopic:
        HadoopFileSystem(self.spark, self.path).make_folder(self.path)
        return self

    def read(self) -> DataFrame:
        return spread(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            ),
            self.path,
        )

    def publish(self, records: DataFrame, order: Sequence[str] = ()) -> None:
        """Publish the records atomically. Each task assigns its own offsets, so there are gaps between tasks."""
        target_partition = F.pmod(
            F.hash(F.coalesce("msg_key", "msg_value")), F.lit(self.partitions)
        )
        records = records.withColumn("msg_partition", target_partition)
        if order:
            records = records.repartitionByRange("msg_partition", *order)
        messages = records.sortWithinPartitions("msg_partition", *order).withColumns(
            {
                "msg_topic": F.lit(self.name),
                "msg_offset": F.monotonically_increasing_id() + self._next_offset(),
                "msg_timestamp": F.current_timestamp(),
                "msg_timestamp_type": F.lit(0),
            }
        )
        # Readers skip names that start with an underscore.
        staging_dir = f"{self.path}/_draft-{uuid4().hex}"
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(staging_dir)
        self.receive(staging_dir)

    def unlimited(self) -> FolderTopic:
        return replace(self, max_files_per_batch=None)

    def receive(self, staging_dir: str) -> None:
        """Move a fully written folder of messages into the topic, so they become visible to readers atomically."""
        HadoopFileSystem(self.spark, self.path).move(
            staging_dir, f"{self.path}/messages-{uuid4().hex}"
        )

    def _subscribe(self, start_offsets: MeasuredFrame | None) -> DataFrame:
        path = self.path
        if HadoopFileSystem(self.spark, path).is_file(path):
            # The file stream source requires a directory or a glob, so express a single file as a glob.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return spread(reader.parquet(path), self.path)

    def _next_offset(self) -> int:
        if not HadoopFileSystem(self.spark, self.path).names(self.path):
            return 0
        return self.read().agg(F.expr("coalesce(max(msg_offset) + 1, 0)")).first()[0]
