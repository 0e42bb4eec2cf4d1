"""Recommended Spark settings and helpers for building and inspecting a session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Maximum IN list size pushed down to Parquet as individual values. Longer lists use only their min and max.
MAX_PUSHDOWN_VALUES = 512

BATCH_SETTINGS = {
    # Caches live for one batch and hold mostly random ids, so compressing them doubles their cost for little gain.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
}

SETTINGS = {
    **BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rebuild their plans every micro-batch. Capturing a call site per expression triples that cost,
    # and concurrent streams generate more classes than the default codegen cache holds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

BROADCAST_BYTES_SETTING = "spark.tillstream.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it.

    The settings only affect performance, so the library gives the same results in any other session.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit. Always false if auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
