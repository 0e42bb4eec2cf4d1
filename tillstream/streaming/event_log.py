"""The event log: validated events of every status, with their Kafka position and timestamp."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import rules
from tillstream.operators import decoding
from tillstream.sources.topics import Topic
from tillstream.streaming.landing import land_into
from tillstream.streaming.runner import (
    EVENT_TRIGGER,
    Reporter,
    log_report,
    start_stream,
)
from tillstream.tables import Table, open_table
from tillstream.tables.specs import EVENT_LOG_QUARANTINE


def start_event_log(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    quarantine: Table | None = None,
    trigger: str = EVENT_TRIGGER,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Append the topic's events to the event log exactly once.

    Messages with no id or with out-of-range amounts are dropped. Those that pass this filter but
    violate another table constraint go to ``quarantine`` (by default a table in the checkpoint directory),
    so that one bad event never fails a batch.
    """
    quarantine = quarantine or open_table(
        source.spark, checkpoint, EVENT_LOG_QUARANTINE
    )
    return start_stream(
        decoding.decode_and_validate(source.read_stream(), target.refuses).where(
            rules.passes_event_log_filter()
        ),
        land_into(target, quarantine),
        job="event_log",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )
