"""Reconciliation reports for the Kafka topic and the tables loaded from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import metrics, rules, utc
from tillstream.functions.lifecycle import has_status
from tillstream.operators import decoding
from tillstream.operators.dedup import lowest_position
from tillstream.operators.joins import lookup_join, prefilter_by_keys
from tillstream.operators.positions import PositionSet
from tillstream.operators.windows import aggregate_sales_exact
from tillstream.schemas import (
    EVENT_FIELDS,
    TOPIC_PARTITION_KEY,
    POSITION_KEY,
    SALES_METRICS,
    TOTAL_AMOUNT,
    WINDOW_KEY,
)
from tillstream.sources.commits import LANDING_GROUP, latest_commits
from tillstream.workspace import materialize


def reconcile_mart_with_log(mart: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the mart's metrics minus the event log's, per minute, over the time range that the mart covers.

    The mart's order count is approximate, so its error is reported but does not affect ``verdict``.
    """
    start_micros, end_micros = mart.agg(
        F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_end"))
    ).first()
    in_mart_range = (F.col("event_time") >= utc.timestamp_literal(start_micros)) & (
        F.col("event_time") < utc.timestamp_literal(end_micros)
    )
    log_sales = aggregate_sales_exact(
        event_log.where(has_status("paid") & in_mart_range)
    )
    metrics_struct = F.struct(*SALES_METRICS)
    joined = mart.select(*WINDOW_KEY, metrics_struct.alias("mart")).join(
        log_sales.select(*WINDOW_KEY, metrics_struct.alias("log")),
        list(WINDOW_KEY),
        "full",
    )

    def compute_diff(metric_name: str) -> Column:
        return metrics.coalesce_zero(f"mart.{metric_name}") - metrics.coalesce_zero(
            f"log.{metric_name}"
        )

    match_status = (
        F.when(F.isnull("log"), "mart_only")
        .when(F.isnull("mart"), "log_only")
        .when(
            (compute_diff("items_count") == 0) & (compute_diff("revenue") == 0), "match"
        )
        .otherwise("differs")
    )
    return joined.select(
        *WINDOW_KEY,
        metrics.coalesce_zero("log.orders_count").alias("log_orders"),
        compute_diff("orders_count").alias("orders_diff"),
        compute_diff("items_count").alias("items_diff"),
        compute_diff("revenue").cast(TOTAL_AMOUNT).alias("revenue_diff"),
        match_status.alias("verdict"),
    )


def reconcile_raw_with_log(raw_events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return events that exist in only one event table, or whose content or position differs between the two."""
    compare_cols = [
        name for name in (*EVENT_FIELDS, *POSITION_KEY) if name != "event_id"
    ]
    content = F.struct(*compare_cols)
    joined = raw_events.select("event_id", content.alias("raw")).join(
        event_log.select("event_id", content.alias("log")), "event_id", "full"
    )
    mismatch_exprs = ", ".join(
        f"IF(raw.{name} <=> log.{name}, NULL, '{name}')" for name in compare_cols
    )
    return joined.where("NOT raw <=> log").selectExpr(
        "event_id",
        "CASE WHEN log IS NULL THEN 'raw_only' WHEN raw IS NULL THEN 'log_only' ELSE 'differs' END AS verdict",
        f"IF(raw IS NULL OR log IS NULL, NULL, concat_ws(',', {mismatch_exprs})) AS differing_columns",
        "coalesce(raw.event_time, log.event_time) AS event_time",
    )


def lost_messages(
    messages: DataFrame,
    commits: DataFrame,
    raw_events: DataFrame,
    consumer_group: str = LANDING_GROUP,
) -> DataFrame:
    """Return storable messages below the group's committed offsets whose events are missing from the raw table."""
    messages_with_lineage = decoding.with_lineage(messages)
    with_commits = lookup_join(
        messages_with_lineage,
        materialize(latest_commits(commits, consumer_group)),
        TOPIC_PARTITION_KEY,
        keys_from=messages_with_lineage,
    )
    consumed_events = decoding.decode_storable_events(
        with_commits.where("kafka_offset < next_offset")
    )
    columns = [*POSITION_KEY, "event_id", "order_id", "status", "line_total"]
    expected = materialize(consumed_events.select(*columns).distinct())

    stored_ids = prefilter_by_keys(
        raw_events.select("event_id"), expected, ["event_id"]
    )
    missing_ids = materialize(
        expected.frame.select("event_id")
        .distinct()
        .join(stored_ids, "event_id", "left_anti")
    )
    missing_events = lookup_join(
        expected.frame, missing_ids, ["event_id"], keys_from=expected.frame
    ).select(*columns)
    return PositionSet.of(raw_events, within=expected.frame).mark(
        missing_events, "position_taken"
    )


def revenue_gap(messages: DataFrame) -> DataFrame:
    """Break down the mart's hourly revenue by the reasons an event table would hold less.

    The difference comes from duplicate rows, sales that fail validation, and resent events already stored
    from an earlier message. The remainder is ``clean_revenue``.
    """
    clean_revenue = metrics.coalesce_zero("stored_revenue")
    sale_hour = F.when(
        rules.is_sale(), utc.floor_to_period("event_time", utc.HOUR)
    ).alias("hour_start")
    events = decoding.with_canonical_id(
        decoding.decode(messages).withColumn("storable", rules.passes_table_rules())
    )
    events = events.select(
        "event_id", *POSITION_KEY, sale_hour, "line_total", "storable"
    )
    events = materialize(events.where("storable OR hour_start IS NOT NULL")).frame
    joined = _hourly_mart_revenue(events).join(
        _hourly_stored_revenue(events), "hour_start", "left"
    )
    return joined.select(
        "hour_start",
        "mart_revenue",
        "repeated_revenue",
        "unstorable_revenue",
        (F.col("storable_revenue") - clean_revenue)
        .cast(TOTAL_AMOUNT)
        .alias("resent_revenue"),
        clean_revenue.alias("clean_revenue"),
    )


def _hourly_mart_revenue(events: DataFrame) -> DataFrame:
    """Return hourly revenue as the mart counts it, split into duplicate rows, invalid messages and valid messages."""
    per_position = (
        events.where("hour_start IS NOT NULL")
        .groupBy(*POSITION_KEY, "hour_start", "line_total", "storable")
        .agg(F.count("*").alias("copies"))
    )
    return per_position.groupBy("hour_start").agg(
        metrics.amount(F.expr("line_total * copies")).alias("mart_revenue"),
        metrics.amount(F.expr("line_total * (copies - 1)")).alias("repeated_revenue"),
        metrics.amount("line_total", ~F.col("storable")).alias("unstorable_revenue"),
        metrics.amount("line_total", F.col("storable")).alias("storable_revenue"),
    )


def _hourly_stored_revenue(events: DataFrame) -> DataFrame:
    """Return the hourly revenue an event table would hold. Deduplication keeps the first copy, whatever its status."""
    storable_events = events.where("storable").drop("storable")
    return (
        lowest_position(storable_events)
        .groupBy("hour_start")
        .agg(metrics.amount("line_total").alias("stored_revenue"))
    )
