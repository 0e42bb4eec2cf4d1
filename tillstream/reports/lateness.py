"""Reports on late, future-dated and out-of-order events, and their impact on the sales mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import metrics, rules, utc
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import SortedGroups, max_before
from tillstream.operators.padding import pad_with_null_rows
from tillstream.operators.windows import DEFAULT_LATENESS
from tillstream.schemas import TOPIC_PARTITION_KEY, POSITION_KEY
from tillstream.workspace import MeasuredFrame, materialize

ALLOWED_LATENESS_SECONDS = (0, 30, 60, 120, 300, 900, 3600)


def lateness_tradeoff(
    messages: DataFrame,
    watermark_delays: Sequence[int] = ALLOWED_LATENESS_SECONDS,
    trigger: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Summarize the sales that a streaming mart would drop under each watermark delay, given in seconds.

    Sales in the same micro-batch and one-minute window are kept or dropped together, so they are
    pre-aggregated and all delays are evaluated in one pass.
    """
    batch_sales = materialize(_sales_by_batch_and_minute(messages, trigger)).frame
    is_dropped = utc.micros_between("window_end", "clock") >= F.expr(
        "allowance_seconds * 1000000L"
    )
    per_window = (
        lookup_join(
            batch_sales,
            _max_event_time_before_batch(batch_sales),
            ["batch"],
            keys_from=batch_sales,
        )
        .withColumn("allowance_seconds", F.explode(F.lit(list(watermark_delays))))
        .groupBy("allowance_seconds", "window_end")
        .agg(
            F.sum("sales").alias("all_sales"),
            F.sum(F.when(is_dropped, F.col("sales"))).alias("lost_sales"),
            metrics.amount("revenue", is_dropped).alias("lost_revenue"),
        )
    )
    return (
        pad_with_null_rows(per_window, "allowance_seconds", watermark_delays)
        .groupBy("allowance_seconds")
        .agg(
            metrics.coalesce_zero(F.sum("all_sales")).alias("all_sales"),
            metrics.coalesce_zero(F.sum("lost_sales")).alias("lost_sales"),
            metrics.amount("lost_revenue").alias("lost_revenue"),
            F.count("lost_sales").alias("windows_affected"),
        )
    )


def _sales_by_batch_and_minute(messages: DataFrame, trigger: timedelta) -> DataFrame:
    batch = utc.period_index("kafka_timestamp", trigger).alias("batch")
    window_end = utc.add_duration(
        utc.floor_to_period("event_time", utc.MINUTE), utc.MINUTE
    ).alias("window_end")
    return (
        decoding.sales(messages)
        .groupBy(batch, window_end)
        .agg(
            F.count("*").alias("sales"),
            F.sum("line_total").alias("revenue"),
            F.max("event_time").alias("newest"),
        )
    )


def _max_event_time_before_batch(batch_sales: DataFrame) -> MeasuredFrame:
    """Return each batch's ``clock``: the maximum sale event time in earlier batches, or null if there are none."""
    batches = SortedGroups.whole(
        batch_sales.groupBy("batch").agg(F.max("newest").alias("newest")), ["batch"]
    )
    return materialize(
        batches.scan(clock=max_before(F.col("newest"))).rows.drop("newest")
    )


def future_dated_events(
    messages: DataFrame, watermark_delay: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Return messages whose event time is after their Kafka timestamp, which suggests producer clock skew.

    A sale is flagged ``endangers_mart`` if its event time minus ``watermark_delay`` reaches the end of the
    minute in which it was sent: the watermark then closes that window early, and on-time sales are dropped.
    """
    lead_micros = utc.micros_between("kafka_timestamp", "event_time")
    minute_end = utc.add_duration(
        utc.floor_to_period("kafka_timestamp", utc.MINUTE), utc.MINUTE
    )
    closes_window_early = F.coalesce(
        rules.is_sale()
        & (utc.add_duration("event_time", -watermark_delay) >= minute_end),
        F.lit(False),
    )
    future_dated = decoding.decode(messages, rules.SALE_FIELDS).where(lead_micros > 0)
    diagnostic_cols = [
        lead_micros.alias("lead_micros"),
        closes_window_early.alias("endangers_mart"),
    ]
    return future_dated.select(
        *decoding.LINEAGE_FIELDS, "event_id", "status", "event_time", *diagnostic_cols
    ).distinct()


def out_of_order_events(messages: DataFrame) -> DataFrame:
    """Return storable messages that follow a newer event of the same order in their partition.

    Keying by order is meant to keep an order's events in sequence. These messages would cause a
    last-write-wins consumer to overwrite newer state with stale data.
    """
    events = decoding.decode_storable_events(messages).select(
        *POSITION_KEY, "event_id", "order_id", "status", "event_time"
    )
    by_offset = SortedGroups.of(
        materialize(events.distinct()),
        [*TOPIC_PARTITION_KEY, "order_id"],
        ["kafka_offset"],
    )
    with_running_max = by_offset.scan(
        newest_before=max_before(F.col("event_time"))
    ).rows
    return with_running_max.where("event_time < newest_before")
