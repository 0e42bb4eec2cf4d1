"""Log Spark's progress metrics for each micro-batch: duration, state size and late data dropped."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

logger = logging.getLogger(__name__)

_LISTENER_DRAIN_TIMEOUT_SECONDS = 10


class ProgressLogger(StreamingQueryListener):
    """Log one line per batch, at warning level if late events were dropped, since their revenue is lost."""

    def __init__(self) -> None:
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s has started as stream %s", event.name, event.id)
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Events are partially aggregated before the state operator, so this metric counts groups, not events.
        dropped_groups = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        logger.log(
            logging.WARNING if dropped_groups else logging.INFO,
            "%s batch %d: messages=%d milliseconds=%d state_rows=%d late_groups_dropped=%d",
            progress.name,
            progress.batchId,
            sum(source.numInputRows for source in progress.sources),
            progress.batchDuration,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            dropped_groups,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        logger.info(
            "Stream %s has %s", event.id, "failed" if event.exception else "stopped"
        )
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def await_last_events(self) -> None:
        """Wait, with a timeout, for each started query's termination event, which Spark delivers asynchronously."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _LISTENER_DRAIN_TIMEOUT_SECONDS
            )


@contextmanager
def logging_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of all streaming queries in the session while the context is active."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.await_last_events()
        spark.streams.removeListener(listener)
