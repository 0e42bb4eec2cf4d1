"""Replay recorded messages through a job to simulate deliveries, stops, restarts and a crash."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.deliveries import deliver_hourly
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.runner import (
    BACKLOG_TRIGGER,
    BatchReport,
    log_report,
    run_with_restarts,
)

logger = logging.getLogger(__name__)

_IMMEDIATE_TRIGGER = "0 seconds"


def replay_with_restarts(
    messages: DataFrame, topic: FolderTopic, start_query: Callable[..., StreamingQuery]
) -> None:
    """Deliver ``messages`` to ``topic`` one hour at a time, running the job to completion after each delivery.

    ``start_query`` takes a ``trigger`` and starts the job on ``topic``. The job stops after each delivery, so
    state carries over only through its checkpoint. Failed runs are retried.
    """
    for _ in deliver_hourly(messages, topic):
        run_with_restarts(partial(start_query, trigger=BACKLOG_TRIGGER))


def replay_live(
    messages: DataFrame, topic: FolderTopic, start_query: Callable[..., StreamingQuery]
) -> None:
    """Deliver ``messages`` to a running query one hour at a time, waiting for each delivery to be processed.

    If the query fails, it is restarted from its checkpoint, with one retry per delivery.
    """
    query = None
    try:
        for _ in deliver_hourly(messages, topic):
            query = query or start_query(trigger=_IMMEDIATE_TRIGGER)
            try:
                query.processAllAvailable()
            except StreamingQueryException:
                logger.warning("The stream failed and restarts from its checkpoint")
                query.stop()
                query = start_query(trigger=_IMMEDIATE_TRIGGER)
                query.processAllAvailable()
    finally:
        if query:
            query.stop()


class CrashInjector:
    """A batch reporter that fails the job once, after rows are written but before the checkpoint commit."""

    def __init__(self) -> None:
        self.crashed_in: BatchReport | None = None

    def __call__(self, report: BatchReport) -> None:
        log_report(report)
        if self.crashed_in is None and any(report.counts.values()):
            self.crashed_in = report
            raise RuntimeError(
                f"Crash drill: {report.job} fails on purpose after writing batch {report.batch_id}"
            )
