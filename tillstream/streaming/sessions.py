"""Sessionize each customer's order and payment events.

Spark's ``session_window`` emits a session only after it closes, and sorts all of a customer's rows
in one task. This job instead pre-aggregates events into one provisional session per customer and
gap-sized time bucket, since a session cannot split within a bucket. Even the busiest customer has under
a hundred provisional sessions a day, and only those are sorted and merged with the stored sessions.

Sessions are partitioned by start day, with a separate partition for the few that last longer than a day.
A batch therefore reads only the partitions around its events, regardless of the size of the history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.operators import decoding
from tillstream.schemas import TIMESTAMP, LONG, TEXT, TOTAL_AMOUNT, build_schema
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    EVENT_TRIGGER,
    Reporter,
    log_report,
    start_stream,
    stream_id,
)
from tillstream.tables import REMOVED, Partitioning, Table, TableSpec
from tillstream.workspace import cached, materialize

CUSTOMER_SESSIONS = TableSpec(
    "customer_sessions",
    build_schema(
        {
            "customer_id": LONG,
            "session_start": TIMESTAMP,
            "session_end": TIMESTAMP,
            "event_count": LONG,
            "paid_amount": TOTAL_AMOUNT,
            "filed_under": LONG,
            "stream_id": TEXT,
            "spark_batch_id": LONG,
        }
    ),
    key=("customer_id", "session_start", "filed_under"),
    partitioning=Partitioning("filed_under"),
)

# Sentinel partition value for sessions longer than a day. It cannot collide with a real day index.
_LONG_SESSION_BUCKET = -1_000_000


def start_customer_sessions(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = EVENT_TRIGGER,
    gap: timedelta = timedelta(minutes=15),
    report: Reporter = log_report,
) -> StreamingQuery:
    """Start a stream that upserts sessions, including open ones. Inactivity longer than ``gap`` ends a session.

    A late event can merge two sessions, which deletes the later session's row. Replayed batches are
    detected by the batch id stored in the table, so the table is tied to its checkpoint. Any other
    checkpoint would double-count events and raises ``ValueError``.
    """
    existing_row = target.create().read().select("stream_id").first()
    if existing_row and existing_row.stream_id != stream_id(source.spark, checkpoint):
        raise ValueError(
            f"{target.spec.name} was not filled from {checkpoint}; use its own checkpoint or a new table"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(_build_provisional_sessions(batch_df, gap)) as provisional:
            if not provisional.rows:
                return {"changed": 0}
            segments_df = _read_candidate_sessions(
                provisional.frame, target, gap
            ).unionByName(provisional.frame, allowMissingColumns=True)
            segments_df = segments_df.withColumn(
                "stream_id", F.lit(stream_id(source.spark, checkpoint))
            )
            return {
                "changed": target.upsert(
                    _compute_session_changes(segments_df, gap, batch_id), batch_id
                )
            }

    events_df = decoding.decode_storable_events(
        source.read_stream(), ["created", "paid"]
    )
    stream_df = events_df.select("customer_id", "status", "event_time", "line_total")
    return start_stream(
        stream_df,
        write_batch,
        job="customer_sessions",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )


def _build_provisional_sessions(events_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events into one provisional session per customer and time bucket of length ``gap``."""
    provisional_df = events_df.groupBy(
        "customer_id", utc.period_index("event_time", gap).alias("stretch")
    ).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("event_count"),
        metrics.amount("line_total", has_status("paid")).alias("paid_amount"),
    )
    return provisional_df.drop("stretch")


def _read_candidate_sessions(
    provisional_df: DataFrame, sessions_table: Table, gap: timedelta
) -> DataFrame:
    """Read each customer's stored sessions from partitions that could hold one within ``gap`` of a provisional one."""
    first_day = utc.period_index(
        utc.add_duration("session_start", -gap - utc.DAY), utc.DAY
    )
    last_day = utc.period_index(utc.add_duration("session_end", gap), utc.DAY)
    days = F.array_append(F.sequence(first_day, last_day), _LONG_SESSION_BUCKET)
    lookup_keys = materialize(
        provisional_df.select(
            "customer_id", F.explode(days).alias("filed_under")
        ).distinct()
    )
    return sessions_table.read_matching(lookup_keys, "customer_id", "filed_under")


def _assign_session_numbers(segments_df: DataFrame, gap: timedelta) -> DataFrame:
    """Add each segment's ``session`` number and an ``opens`` flag marking the first segment of a session."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "spark_batch_id"
    )
    previous_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = F.coalesce(
        utc.micros_between(previous_max_end, "session_start") > utc.to_micros(gap),
        F.lit(True),
    )
    return segments_df.withColumn("opens", starts_session).withColumn(
        "session", F.count_if("opens").over(customer_window)
    )


def _compute_session_changes(
    segments_df: DataFrame, gap: timedelta, batch_id: int
) -> DataFrame:
    """Merge provisional sessions (null batch id) with stored sessions and return the rows to upsert or delete.

    The first segment of a session carries its totals. Stored sessions with a different key become tombstones.
    """
    session_window = Window.partitionBy("customer_id", "session")
    is_new = F.col("spark_batch_id").isNull()
    already_counted = F.bool_or(F.col("spark_batch_id").eqNullSafe(batch_id)).over(
        session_window
    )
    start = F.min("session_start").over(session_window)
    end = F.max("session_end").over(session_window)
    is_long = utc.micros_between(start, end) > utc.to_micros(utc.DAY)
    partition_value = F.when(is_long, _LONG_SESSION_BUCKET).otherwise(
        utc.period_index(start, utc.DAY)
    )
    merged_df = _assign_session_numbers(segments_df, gap).withColumns(
        {
            "grows": F.bool_or(is_new).over(session_window) & ~already_counted,
            "leaves": ~is_new
            & (
                (F.col("session_start") > start)
                | (F.col("filed_under") != partition_value)
            ),
            "now_under": partition_value,
            "session_end": end,
            "event_count": F.sum("event_count").over(session_window),
            "paid_amount": F.sum("paid_amount").over(session_window),
        }
    )
    tombstone_flags = F.expr(
        "explode(array_compact(array(IF(opens, false, NULL), IF(leaves, true, NULL))))"
    )
    changes_df = merged_df.where("grows").withColumn(REMOVED, tombstone_flags)
    return changes_df.withColumn(
        "filed_under", F.expr(f"IF({REMOVED}, filed_under, now_under)")
    )
