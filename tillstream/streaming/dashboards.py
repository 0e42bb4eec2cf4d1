"""Windowed metrics for live dashboards: sales by city, top products and topic health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import metrics, rules, utc
from tillstream.functions.lifecycle import STATUSES, has_status
from tillstream.operators import decoding
from tillstream.operators.windows import DEFAULT_LATENESS, aggregate_by_window
from tillstream.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    WINDOW_AMOUNT,
    WINDOW_COLUMNS,
    build_schema,
)
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    SALES_TRIGGER,
    BatchWriter,
    Reporter,
    log_report,
    start_stream,
    make_upsert_writer,
)
from tillstream.streaming.tuning import StateSize
from tillstream.tables import Partitioning, Table, TableSpec
from tillstream.workspace import cached

CITY_SALES = TableSpec(
    "sliding_city_sales",
    build_schema(
        {
            **WINDOW_COLUMNS,
            "city": TEXT,
            "sale_count": LONG,
            "items_count": LONG,
            "revenue": WINDOW_AMOUNT,
        },
        nullable=("city",),
    ),
    key=("window_start", "city"),
    partitioning=Partitioning.by_days("window_start"),
)

TOP_PRODUCTS = TableSpec(
    "top_products",
    build_schema(
        {
            "window_start": TIMESTAMP,
            "place": INT,
            "product_id": LONG,
            "items_count": LONG,
            "revenue": WINDOW_AMOUNT,
        }
    ),
    key=("window_start", "place"),
    partitioning=Partitioning.by_days("window_start", 32),
)

TOPIC_HEALTH = TableSpec(
    "topic_health",
    build_schema(
        {
            "minute_start": TIMESTAMP,
            "category": TEXT,
            "messages": LONG,
            "value_bytes": LONG,
            "late_messages": LONG,
        }
    ),
    key=("minute_start", "category"),
    partitioning=Partitioning.by_days("minute_start", 8),
)


def start_city_sales(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = SALES_TRIGGER,
    window: timedelta = timedelta(minutes=5),
    slide: timedelta = utc.MINUTE,
    lateness: timedelta = DEFAULT_LATENESS,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Aggregate sales by city over a sliding window. Sales with a null city form their own group."""
    aggregations = [
        F.count("*").alias("sale_count"),
        metrics.items_count(),
        metrics.revenue(),
    ]
    sales = decoding.sales(source.unlimited().read_stream(), ["city"])
    return start_stream(
        aggregate_by_window(
            sales,
            aggregations,
            keys=["city"],
            size=window,
            slide=slide,
            lateness=lateness,
        ),
        make_upsert_writer(target),
        job="city_sales",
        checkpoint=checkpoint,
        trigger=trigger,
        mode="update",
        state=StateSize.PER_KEY,
        report=report,
    )


def start_top_products(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = SALES_TRIGGER,
    places: int = 5,
    window: timedelta = timedelta(minutes=10),
    lateness: timedelta = DEFAULT_LATENESS,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Maintain a leaderboard of the top products by revenue per window, breaking ties by lowest product id."""
    sales = decoding.sales(source.unlimited().read_stream(), ["product_id"]).where(
        "product_id IS NOT NULL"
    )
    aggregations = [metrics.items_count(), metrics.revenue()]
    return start_stream(
        aggregate_by_window(
            sales, aggregations, keys=["product_id"], size=window, lateness=lateness
        ).drop("window_end"),
        _make_leaderboard_writer(target.create(), places),
        job="top_products",
        checkpoint=checkpoint,
        trigger=trigger,
        mode="update",
        state=StateSize.PER_KEY,
        report=report,
    )


def _make_leaderboard_writer(leaderboard: Table, places: int) -> BatchWriter:
    """Return a batch writer that merges updated product totals into the leaderboard.

    Totals never decrease, so only the stored top products and those updated in the batch need ranking.
    Rows are keyed by rank, so the upsert overwrites any product that drops out.
    """

    def write_batch(updated_totals: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(_rank_top_products(updated_totals, places)) as batch_top:
            if not batch_top.rows:
                return {"upserted": 0}
            stored_top = leaderboard.read_matching(batch_top, "window_start")
            max_totals = [
                F.max(name).alias(name) for name in ("items_count", "revenue")
            ]
            candidates = (
                batch_top.frame.unionByName(stored_top)
                .groupBy("window_start", "product_id")
                .agg(*max_totals)
            )
            return {
                "upserted": leaderboard.upsert(
                    _rank_top_products(candidates, places), batch_id
                )
            }

    return write_batch


def _rank_top_products(totals: DataFrame, places: int) -> DataFrame:
    # Spark applies the rank limit per task before the shuffle, so no task has to collect all of a window's products.
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("revenue"), "product_id"
    )
    return totals.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= places
    )


def start_topic_health(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = SALES_TRIGGER,
    lateness: timedelta = DEFAULT_LATENESS,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Count messages, bytes and late events by Kafka timestamp minute and status.

    Messages that fail validation are categorized as ``invalid`` and unknown statuses as ``other``. There is no
    watermark, because the monitor must not drop late data; state grows by at most seven rows per minute.
    """
    category = (
        F.when(~rules.passes_table_rules(), "invalid")
        .when(has_status(*STATUSES), F.col("status"))
        .otherwise("other")
    )
    is_late = utc.micros_between("event_time", "kafka_timestamp") > utc.to_micros(
        lateness
    )
    health_metrics = (
        decoding.decode(source.read_stream(), keep=["msg_value"])
        .groupBy(
            utc.floor_to_period("kafka_timestamp", utc.MINUTE).alias("minute_start"),
            category.alias("category"),
        )
        .agg(
            F.count("*").alias("messages"),
            metrics.coalesce_zero(F.sum(F.octet_length("msg_value"))).alias(
                "value_bytes"
            ),
            F.count_if(is_late).alias("late_messages"),
        )
    )
    return start_stream(
        health_metrics,
        make_upsert_writer(target),
        job="topic_health",
        checkpoint=checkpoint,
        trigger=trigger,
        mode="update",
        state=StateSize.FEW_ROWS,
        report=report,
    )
