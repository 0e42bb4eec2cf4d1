"""Start streaming queries, report their batch metrics and restart them on failure."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.files import HadoopFileSystem
from tillstream.streaming.tuning import StateSize, stream_settings, while_starting
from tillstream.tables import Table

logger = logging.getLogger(__name__)

# Maps to Spark's availableNow trigger: process everything currently in the topic, then stop.
BACKLOG_TRIGGER = "backlog"

# Default trigger intervals for event-level jobs and aggregation jobs, respectively.
EVENT_TRIGGER = "5 seconds"
SALES_TRIGGER = "10 seconds"

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch, such as the number of rows written or skipped."""

    job: str
    batch_id: int
    counts: Mapping[str, int]


Reporter = Callable[[BatchReport], None]
BatchWriter = Callable[[DataFrame, int], Mapping[str, int]]


def log_report(report: BatchReport) -> None:
    counts = " ".join(f"{name}={count}" for name, count in report.counts.items())
    logger.info("%s batch %d: %s", report.job, report.batch_id, counts)


def make_upsert_writer(table: Table) -> BatchWriter:
    """Return an idempotent upsert writer for a stream that emits complete, up-to-date rows."""
    table.create()
    return lambda batch, batch_id: {"upserted": table.upsert(batch, batch_id)}


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the query id from the checkpoint metadata, if any. Batch ids are unique only within a query id."""
    fs = HadoopFileSystem(spark, checkpoint)
    metadata_path = f"{checkpoint}/metadata"
    return (
        json.loads(fs.read_text(metadata_path))["id"]
        if fs.exists(metadata_path)
        else None
    )


def start_stream(
    stream: DataFrame,
    write: BatchWriter,
    *,
    job: str,
    checkpoint: str,
    trigger: str,
    mode: str = "append",
    state: StateSize = StateSize.NONE,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Call ``write`` on each micro-batch of ``stream``. ``trigger`` is an interval or ``BACKLOG_TRIGGER``.

    A batch is committed to ``checkpoint`` only after ``write`` returns. A failed batch is therefore
    replayed on restart, so ``write`` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        report(BatchReport(job, batch_id, write(batch, batch_id)))

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, job, checkpoint, trigger, state)


def start_append_stream(
    stream: DataFrame,
    output_path: str,
    *,
    job: str,
    checkpoint: str,
    trigger: str,
    state: StateSize = StateSize.NONE,
) -> StreamingQuery:
    """Append each row of ``stream`` to a Parquet directory exactly once, using Spark's built-in file sink."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
    )
    return _start_query(stream.sparkSession, writer, job, checkpoint, trigger, state)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    job: str,
    checkpoint: str,
    trigger: str,
    state: StateSize,
) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True}
        if trigger == BACKLOG_TRIGGER
        else {"processingTime": trigger}
    )
    # Spark requires unique names for active queries, and the same job may run for several deployments.
    writer = (
        writer.queryName(f"{job} ({checkpoint})")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
    )
    with while_starting(spark, stream_settings(spark, checkpoint, state)):
        return writer.start()


def run_concurrently(*query_starters: Callable[[], StreamingQuery]) -> None:
    """Run queries until all have terminated. If one fails, stop the others and propagate its error."""
    active_queries: list[StreamingQuery] = []
    try:
        for start_query in query_starters:
            active_queries.append(start_query())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_with_restarts(
    start_query: Callable[[], StreamingQuery], max_restarts: int = 2
) -> None:
    """Run a query to completion, restarting it from its checkpoint on failure up to ``max_restarts`` times."""
    for restarts_left in range(max_restarts, -1, -1):
        try:
            start_query().awaitTermination()
            return
        except StreamingQueryException:
            if not restarts_left:
                raise
            logger.warning("The stream failed and restarts from its checkpoint")
