"""Order lifecycle reports built from order line events.

``order_id`` can be heavily skewed: one id, such as the one for walk-in sales, may hold a large share
of all events. These reports therefore never collect all of an order's events in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import (
    STATUSES,
    first_time,
    has_status,
    last_time,
    stage,
)
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    SortedGroups,
    lead_struct,
    lag_struct,
    count_before,
    sum_before,
)
from tillstream.operators.quantiles import exact_percentiles
from tillstream.schemas import TIMESTAMP, LONG, TEXT, build_schema
from tillstream.tables import TableSpec
from tillstream.workspace import materialize

STATUS_HISTORY = TableSpec(
    "order_status_history",
    build_schema(
        {
            "order_id": LONG,
            "version": LONG,
            "status": TEXT,
            "valid_from": TIMESTAMP,
            "valid_to": TIMESTAMP,
            "event_count": LONG,
        },
        nullable=("valid_to",),
    ),
    key=("order_id", "version"),
)

# Maps each fulfilment step to its start and end statuses.
_FULFILMENT_STEPS = {
    "payment": ("created", "paid"),
    "shipping": ("paid", "shipped"),
    "delivery": ("shipped", "delivered"),
}


def status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an order's consecutive events with the same status."""
    numbered = _build_order_timelines(events).scan(
        number=count_before(), before=lag_struct("status"), after=lead_struct("status")
    )

    # A run extends to the next boundary: the start of another run, or the order's last event.
    starts_run = F.expr("NOT before.status <=> status")
    boundaries = numbered.where(starts_run | F.isnull("after"))
    runs = boundaries.scan(
        earlier_runs=count_before(), next=lead_struct("status", "event_time", "number")
    ).rows
    return runs.where(starts_run).selectExpr(
        "order_id",
        "earlier_runs + 1 AS version",
        "status",
        "event_time AS valid_from",
        "IF(next.status != status, next.event_time, NULL) AS valid_to",
        # If the next boundary has the same status, it is the order's last event and belongs to this run.
        "coalesce(next.number - number + int(next.status = status), 1) AS event_count",
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Return the count and median duration of each direct transition between two different order statuses."""
    with_previous = (
        _build_order_timelines(events)
        .scan(before=lag_struct("status", "event_time"))
        .rows
    )
    transitions = with_previous.where("before.status != status").select(
        F.col("before.status").alias("from_status"),
        F.col("status").alias("to_status"),
        utc.whole_periods_between("before.event_time", "event_time", utc.SECOND).alias(
            "seconds"
        ),
    )
    medians = exact_percentiles(
        materialize(transitions).frame,
        ["from_status", "to_status"],
        "seconds",
        {"p50_seconds": 50},
    )
    return medians.withColumnRenamed("row_count", "transitions")


def _build_order_timelines(events: DataFrame) -> SortedGroups:
    timeline = events.select(
        "order_id", "status", "event_time", stage().alias("stage"), "event_id"
    )
    return SortedGroups.of(timeline, ["order_id"], ["event_time", "stage", "event_id"])


def open_orders_by_hour(events: DataFrame) -> DataFrame:
    """Return each fulfilment step's backlog at the end of every hour in which an order entered or left it.

    An order enters a step at its first event with the start status, and leaves at its first with any later status.
    """
    wait_intervals = []
    for step, (start_status, _) in _FULFILMENT_STEPS.items():
        end_time = first_time(*STATUSES[STATUSES.index(start_status) + 1 :])
        wait_intervals.append(
            F.struct(
                first_time(start_status).alias("began"), end_time.alias("ended")
            ).alias(step)
        )
    backlog_changes = (
        events.groupBy("order_id")
        .agg(*wait_intervals)
        .unpivot([], list(_FULFILMENT_STEPS), "waiting_for", "wait")
        .where("wait.began < wait.ended OR wait.ended IS NULL")
        .selectExpr(
            "waiting_for",
            "stack(2, true, wait.began, false, wait.ended) AS (arrives, time)",
        )
        .where("time IS NOT NULL")
    )
    hourly_counts = backlog_changes.groupBy(
        "waiting_for", utc.floor_to_period("time", utc.HOUR).alias("hour_start")
    ).agg(
        F.count_if("arrives").alias("arrived"),
        F.count_if(~F.col("arrives")).alias("departed"),
    )
    net_change = F.col("arrived") - F.col("departed")
    backlog = SortedGroups.of(
        materialize(hourly_counts), ["waiting_for"], ["hour_start"]
    ).scan(earlier=sum_before(net_change))
    return backlog.rows.select(
        *hourly_counts.columns, (F.col("earlier") + net_change).alias("open_orders")
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count how many of each day's new orders reached payment, shipping and delivery, in that sequence.

    Only the payment needs its exact time. An order counts as shipped if its last shipment is at or after that
    payment, and as delivered if the same holds for the last shipment that is followed by a delivery.
    """
    orders = events.groupBy("order_id").agg(
        first_time("created").alias("created_at"),
        *(
            last_time(status).alias(f"last_{status}")
            for status in ("shipped", "delivered", "cancelled")
        ),
    )
    orders = materialize(
        orders.where("created_at IS NOT NULL").withColumn(
            "created_date", utc.to_utc_date("created_at")
        )
    )
    paid_or_shipped = events.where(has_status("paid", "shipped"))
    enriched_events = lookup_join(
        paid_or_shipped, orders, ["order_id"], keys_from=paid_or_shipped
    )
    progress = enriched_events.groupBy("order_id", "created_date", "last_shipped").agg(
        F.expr(
            "min(IF(status = 'paid' AND event_time >= created_at, event_time, NULL)) AS paid_at"
        ),
        F.expr(
            "max(IF(status = 'shipped' AND event_time <= last_delivered, event_time, NULL)) AS last_arrived"
        ),
    )
    progress_flags = progress.selectExpr(
        "created_date",
        "paid_at IS NOT NULL AS paid",
        "last_shipped >= paid_at AS shipped",
        "last_arrived >= paid_at AS delivered",
    )
    order_flags = orders.frame.selectExpr(
        "created_date", "true AS created", "last_cancelled >= created_at AS cancelled"
    )
    counts = [
        F.count_if(flag).alias(flag)
        for flag in ("created", "paid", "shipped", "delivered", "cancelled")
    ]
    return (
        order_flags.unionByName(progress_flags, allowMissingColumns=True)
        .groupBy("created_date")
        .agg(*counts)
    )


def fulfilment_times(events: DataFrame) -> DataFrame:
    """Return the exact median and 90th percentile of each step's duration, by the city of the order's first event."""
    duration_cols = []
    for step, (start_status, end_status) in _FULFILMENT_STEPS.items():
        start_time = first_time(start_status)
        end_time = first_time(end_status)
        duration_cols.append(
            F.when(
                end_time >= start_time,
                utc.whole_periods_between(start_time, end_time, utc.SECOND),
            ).alias(step)
        )
    city = F.min_by("city", F.struct("event_time", "event_id")).alias("city")
    step_durations = (
        events.groupBy("order_id")
        .agg(city, *duration_cols)
        .unpivot("city", list(_FULFILMENT_STEPS), "leg", "seconds")
    )

    valid_durations = materialize(step_durations.dropna(subset="seconds")).frame
    percentiles = exact_percentiles(
        valid_durations,
        ["city", "leg"],
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90},
    )
    return percentiles.withColumnRenamed("row_count", "order_count")


def stalled_orders(
    raw_events: DataFrame, idle_threshold: timedelta = utc.DAY
) -> DataFrame:
    """Return paid orders, neither delivered nor cancelled, idle for over ``idle_threshold`` as of the last load."""
    last_load_time = utc.timestamp_literal(
        raw_events.agg(F.unix_micros(F.max("received_at"))).first()[0]
    )
    orders = (
        raw_events.where(F.col("event_time") <= last_load_time)
        .groupBy("order_id")
        .agg(
            F.when(F.bool_or(has_status("shipped")), "delivery")
            .otherwise("shipping")
            .alias("waiting_for"),
            first_time("paid").alias("paid_at"),
            F.max("event_time").alias("last_event_time"),
            metrics.amount("line_total", has_status("paid")).alias("paid_amount"),
            F.bool_or(has_status("delivered", "cancelled")).alias("closed"),
        )
    )
    is_idle = F.col("last_event_time") < utc.add_duration(
        last_load_time, -idle_threshold
    )
    return orders.where(F.isnotnull("paid_at") & ~F.col("closed") & is_idle).drop(
        "closed"
    )


def unbalanced_orders(events: DataFrame) -> DataFrame:
    """Return paid, non-cancelled orders whose paid amount differs from the total of their created lines."""
    orders = (
        events.where(has_status("created", "paid", "cancelled"))
        .groupBy("order_id")
        .agg(
            first_time("created").alias("created_at"),
            last_time("paid").alias("last_paid_at"),
            metrics.amount("line_total", has_status("created")).alias("ordered_amount"),
            metrics.amount("line_total", has_status("paid")).alias("paid_amount"),
            F.bool_or(has_status("cancelled")).alias("cancelled"),
        )
    )
    paid_orders = orders.where(
        "created_at IS NOT NULL AND last_paid_at IS NOT NULL AND NOT cancelled"
    ).drop("cancelled")
    mismatch_type = F.expr("IF(paid_amount > ordered_amount, 'overpaid', 'underpaid')")
    return paid_orders.where("paid_amount != ordered_amount").withColumn(
        "verdict", mismatch_type
    )


def double_payments(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Return payments made within ``max_gap`` of a previous one with the same content but a different event id."""
    content_cols = [
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "line_total",
        "city",
    ]
    payments = events.where(has_status("paid")).select(
        *content_cols, "event_time", "event_id"
    )
    sorted_payments = SortedGroups.of(
        payments, content_cols, ["event_time", "event_id"]
    )
    candidates = sorted_payments.scan(
        before=lag_struct("event_id", "event_time")
    ).rows.select(
        "event_id",
        F.col("before.event_id").alias("previous_event_id"),
        "order_id",
        "product_id",
        "line_total",
        "event_time",
        utc.micros_between("before.event_time", "event_time").alias("gap_micros"),
    )
    return candidates.where(F.col("gap_micros") <= utc.to_micros(max_gap))
