"""Per-stream Spark settings. They affect performance only, never results."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from enum import Enum, auto

from pyspark.sql import SparkSession

from tillstream.files import HadoopFileSystem
from tillstream.session import BATCH_SETTINGS, is_local, shuffle_partitions

# On a local disk, the default checkpoint manager spawns about twenty shell processes per state file,
# and its checksum files duplicate those that the local file system already writes.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_STATE_ON_DISK_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StateSize(Enum):
    """How much data a stream keeps in Spark's state store."""

    NONE = auto()

    # A few rows per minute or topic partition. Partial aggregation before the shuffle means little data
    # reaches the state store, while every state partition still writes a file in every batch.
    FEW_ROWS = auto()

    # One row per order, product or city in each open window. This can exceed the heap, so it is kept in RocksDB.
    PER_KEY = auto()


def stream_settings(
    spark: SparkSession, checkpoint: str, state: StateSize
) -> dict[str, str]:
    """Return the Spark settings for a stream. Existing session settings take precedence, except shuffle partitions.

    The state store provider and state partition count are fixed by a checkpoint's first run.
    """
    defaults = dict(BATCH_SETTINGS)
    if state is StateSize.PER_KEY:
        defaults |= _STATE_ON_DISK_SETTINGS
    if HadoopFileSystem(spark, checkpoint).is_local:
        defaults |= _LOCAL_CHECKPOINT_SETTINGS
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return settings | {
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark, state))
    }


def _get_state_partition_count(spark: SparkSession, state: StateSize) -> int:
    """Return the number of state partitions, capped at the core count in local mode as Spark never coalesces them."""
    configured = shuffle_partitions(spark)
    parallelism = min(configured, spark.sparkContext.defaultParallelism)
    if state is StateSize.FEW_ROWS:
        return max(2, parallelism // 4)
    return parallelism if state is StateSize.PER_KEY and is_local(spark) else configured


@contextmanager
def while_starting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` temporarily. A stream copies the session config at startup, so it can be restored after."""
    with _start_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
