"""Aggregations over epoch-aligned, end-exclusive event-time windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.schemas import WINDOW_KEY, WINDOW_AMOUNT

# Watermark delay, relative to the event time of the latest sale.
DEFAULT_LATENESS = timedelta(minutes=2)


def aggregate_by_window(
    events: DataFrame,
    aggregates: Sequence[Column],
    *,
    keys: Sequence[str] = (),
    size: timedelta = utc.MINUTE,
    slide: timedelta | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate by window and ``keys``. On a stream, ``lateness`` sets the watermark that evicts old window state."""
    windowed_df = _with_window_columns(events, size, slide or size, lateness)
    return (
        windowed_df.groupBy("window", *WINDOW_KEY, *keys)
        .agg(*aggregates)
        .drop("window")
    )


def aggregate_sales_approx(
    sales: DataFrame,
    size: timedelta = utc.MINUTE,
    lateness: timedelta | None = None,
    order_count_rsd: float = metrics.ORDER_COUNT_RSD,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute items, revenue and an approximate order count per window, with fixed-size state per window."""
    aggregates = [
        metrics.approx_order_count(order_count_rsd),
        metrics.items_count(),
        metrics.revenue(),
    ]
    return aggregate_by_window(
        sales, aggregates, keys=keys, size=size, lateness=lateness
    )


def aggregate_sales_exact(
    sales: DataFrame, size: timedelta = utc.MINUTE, lateness: timedelta | None = None
) -> DataFrame:
    """Compute exact orders, items and revenue per window. Streaming queries must use append mode.

    Pre-aggregating by order distributes a hot window across all tasks and avoids building a set of order ids.
    """
    order_totals = (
        _with_window_columns(sales, size, size, lateness)
        .groupBy("window", *WINDOW_KEY, "order_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("line_total").cast(WINDOW_AMOUNT).alias("line_total"),
        )
    )
    aggregates = [
        F.count("order_id").alias("orders_count"),
        metrics.items_count(),
        metrics.revenue(),
    ]
    return order_totals.groupBy("window", *WINDOW_KEY).agg(*aggregates).drop("window")


def _with_window_columns(
    events: DataFrame, size: timedelta, slide: timedelta, lateness: timedelta | None
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and the ``window`` column that Spark compares with the watermark.

    The watermark starts at the epoch, so Spark would drop pre-1970 events as late even in the first
    batch. The end of their ``window`` is therefore clamped to just after the epoch.
    """
    if lateness is not None:
        events = events.withWatermark("event_time", utc.to_interval_string(lateness))
    events = events.select(
        "*",
        F.window(
            "event_time", utc.to_interval_string(size), utc.to_interval_string(slide)
        ),
    )
    clamped_window = F.expr(
        "struct(window.start AS start, greatest(window.end, timestamp_millis(1)) AS end)"
    )
    return events.select(
        *(name for name in events.columns if name not in ("window", *WINDOW_KEY)),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        clamped_window.alias("window", metadata=events.schema["window"].metadata),
    )
