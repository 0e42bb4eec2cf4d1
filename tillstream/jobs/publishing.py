"""Publish order events to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.encoding import encode, with_line_totals
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import Reporter, log_report, start_stream
from tillstream.workspace import cached

_REPLAY_ORDER = ("event_time", "event_id")


def publish_pending(pending_df: DataFrame, topic: Topic) -> None:
    """Compute line totals and publish one message per pending event. Validation is left to consumers."""
    topic.publish(encode(with_line_totals(pending_df)))


def republish(events_df: DataFrame, topic: Topic) -> None:
    """Republish stored events, sorted by event time and then event id within each order."""
    topic.publish(encode(events_df, keep=_REPLAY_ORDER), order=_REPLAY_ORDER)


def start_publishing(
    events_df: DataFrame,
    topic: Topic,
    checkpoint: str,
    *,
    trigger: str = "1 second",
    report: Reporter = log_report,
) -> StreamingQuery:
    """Publish a stream of events at least once. Replayed batches are resent, and consumers deduplicate by event id."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(batch_df) as batch:
            if batch.rows:
                topic.publish(batch.frame)
        return {"published": batch.rows}

    return start_stream(
        encode(events_df),
        publish_batch,
        job="publish",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )
