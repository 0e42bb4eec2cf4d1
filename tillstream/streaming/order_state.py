"""Current order state, with one row per order.

Every field is a min or max over the order's events. The merge is therefore idempotent and independent of
arrival order, and partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.lifecycle import has_status, stage
from tillstream.operators import decoding
from tillstream.schemas import TIMESTAMP, LONG, TEXT, build_schema
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    EVENT_TRIGGER,
    Reporter,
    log_report,
    start_stream,
)
from tillstream.tables import Partitioning, Table, TableSpec
from tillstream.workspace import cached

_TIMESTAMP_FIELDS = ("first_event_time", "last_event_time", "paid_at")

ORDER_STATE = TableSpec(
    "order_state",
    build_schema(
        {
            "order_id": LONG,
            "status": TEXT,
            "customer_id": LONG,
            **dict.fromkeys(_TIMESTAMP_FIELDS, TIMESTAMP),
        },
        ("paid_at",),
    ),
    key=("order_id",),
    partitioning=Partitioning.by_id("order_id"),
)
_STATE_FIELDS = ORDER_STATE.schema.names


def start_order_state(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    history: DataFrame | None = None,
    trigger: str = EVENT_TRIGGER,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Merge the topic's events into the state table, bootstrapping an empty table from the events in ``history``.

    An older event never overwrites a newer status, and only changed orders are upserted.
    """
    target.create()
    if history is not None and target.read().isEmpty():
        target.append(_merged(_events_to_states(history)))

    def write_batch(states: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(_merged(states)) as batch:
            if not batch.rows:
                return {"changed": 0}
            changed_states = _changed(
                target.read_matching(batch, "order_id"), batch.frame
            )
            return {"changed": target.upsert(changed_states, batch_id)}

    stream = _events_to_states(decoding.decode_storable_events(source.read_stream()))
    return start_stream(
        stream,
        write_batch,
        job="order_state",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )


def _events_to_states(events: DataFrame) -> DataFrame:
    """Convert each event to an order state row based on that event alone."""
    event_time = F.col("event_time")
    timestamp_columns = {
        "first_event_time": event_time,
        "last_event_time": event_time,
        "paid_at": F.when(has_status("paid"), event_time),
    }
    return events.withColumns(timestamp_columns).select(*_STATE_FIELDS)


def _changed(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming and stored states, and return only the new or changed rows."""
    state = F.struct(*_STATE_FIELDS)
    combined = stored.withColumn("before", state).unionByName(
        incoming, allowMissingColumns=True
    )
    return _merged(combined, F.max("before").alias("before")).where(
        ~state.eqNullSafe(F.col("before"))
    )


def _merged(states: DataFrame, *extra_aggregations: Column) -> DataFrame:
    """Aggregate states to one row per order, including any ``extra_aggregations``."""
    merged = states.groupBy("order_id").agg(
        F.max(
            F.struct("last_event_time", stage().alias("stage"), "status", "customer_id")
        ).alias("last"),
        F.min("first_event_time").alias("first_event_time"),
        F.min("paid_at").alias("paid_at"),
        *extra_aggregations,
    )
    return merged.select("*", "last.*").drop("last", "stage")
