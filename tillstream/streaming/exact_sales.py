"""A stricter version of the minute sales mart: deduplicated events, exact order counts and no dropped late data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import metrics, utc
from tillstream.operators import decoding, windows
from tillstream.operators.dedup import lowest_position
from tillstream.schemas import (
    EVENT_COLUMNS,
    TIMESTAMP,
    POSITION_KEY,
    POSITION_COLUMNS,
    SALES_METRICS,
    TEXT,
    WINDOW_KEY,
    build_schema,
)
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    BACKLOG_TRIGGER,
    Reporter,
    log_report,
    start_stream,
)
from tillstream.streaming.tuning import StateSize
from tillstream.tables import REMOVED, Partitioning, Table, TableSpec, open_table
from tillstream.tables.specs import MINUTE_SALES
from tillstream.workspace import cached

EXACT_MINUTE_SALES = replace(MINUTE_SALES, name="minute_sales_exact")

_COUNTED_FIELDS = ("order_id", "quantity", "line_total", "event_time")

# State table in the checkpoint directory: each event's canonical record, stored for every minute its id appears in.
# Append-only: corrections and replays add rows, and the row with the lowest Kafka position takes precedence.
_COUNTED_SALES = TableSpec(
    "counted_sales",
    build_schema(
        {
            "minute": TIMESTAMP,
            "event_id": TEXT,
            **POSITION_COLUMNS,
            **{name: EVENT_COLUMNS[name] for name in _COUNTED_FIELDS},
        },
        nullable=("order_id",),
    ),
    partitioning=Partitioning.by_days("minute"),
)


def start_exact_rebuild(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = BACKLOG_TRIGGER,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Build a new mart from the earliest offset. Requires a fresh checkpoint.

    Sales are deduplicated by event id with no time limit, keeping the record at the lowest Kafka position.
    That record may arrive in a later batch than the duplicate it supersedes, so the minutes of both are
    re-aggregated, and any minute left without sales is deleted. Spark's state store tracks earlier
    duplicates of each id, and a batch reads only the daily partitions of the minutes it affects.
    """
    mart = target.create()
    counted_sales = open_table(source.spark, checkpoint, _COUNTED_SALES)

    def write_batch(updates: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(updates) as batch, cached(
            batch.frame.select("minute").distinct()
        ) as affected_minutes:
            counted_sales.append(batch.frame)
            deduplicated = lowest_position(
                counted_sales.read_matching(affected_minutes, "minute"),
                ["minute", "event_id"],
            )
            totals = windows.aggregate_sales_exact(
                deduplicated.where(F.col("minute") == _event_minute())
            )
            return {
                "upserted": mart.upsert(
                    _totals_or_tombstones(
                        affected_minutes.frame.toDF("window_start"), totals
                    ),
                    batch_id,
                )
            }

    sales = decoding.with_canonical_id(
        decoding.sales(source.read_stream(), ["order_id"])
    )
    events = sales.groupBy("event_id").agg(
        F.min(F.struct(*POSITION_KEY, *_COUNTED_FIELDS)).alias("counting"),
        F.collect_set(_event_minute()).alias("minutes"),
    )
    return start_stream(
        events.select(F.explode("minutes").alias("minute"), "event_id", "counting.*"),
        write_batch,
        job="exact_rebuild",
        checkpoint=checkpoint,
        trigger=trigger,
        mode="update",
        state=StateSize.PER_KEY,
        report=report,
    )


def _event_minute() -> Column:
    return utc.floor_to_period("event_time", utc.MINUTE)


def _totals_or_tombstones(minutes: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row for each of ``minutes``: its totals, or a tombstone if it has no sales."""
    bounds = minutes.withColumn(
        "window_end", utc.add_duration("window_start", utc.MINUTE)
    )
    changes = bounds.join(totals, list(WINDOW_KEY), "left").withColumn(
        REMOVED, F.col("revenue").isNull()
    )
    return changes.withColumns(
        {name: metrics.coalesce_zero(name) for name in SALES_METRICS}
    )
