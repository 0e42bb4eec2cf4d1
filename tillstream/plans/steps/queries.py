"""Queries that run each ingestion step in isolation over a full snapshot table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import metrics, rules, wire
from tillstream.jobs.publishing import publish_pending
from tillstream.operators import decoding, encoding, windows
from tillstream.operators.dedup import lowest_position, deduplicate_new_rows
from tillstream.reports import stored
from tillstream.schemas import (
    EVENT_FIELDS,
    TOPIC_PARTITION_KEY,
    POSITION_KEY,
    SALES_METRICS,
    WINDOW_KEY,
)
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.synthetic import synthesize_events
from tillstream.streaming.replay import replay_with_restarts
from tillstream.streaming.runner import (
    BACKLOG_TRIGGER,
    start_append_stream,
    start_stream,
    make_upsert_writer,
)
from tillstream.streaming.tuning import StateSize
from tillstream.tables import Table, TableSpec, specs
from tillstream.tables.database import scratch_database
from tillstream.workspace import materialize


def generate_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic event per message, for load testing with real arrival patterns."""
    arrivals = (
        decoding.with_lineage(Snapshot(spark, data_dir).messages)
        .select(*decoding.LINEAGE_FIELDS)
        .distinct()
    )
    return synthesize_events(arrivals, POSITION_KEY, "kafka_timestamp")


def derive_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the pending events' prices to cents and derive their line totals."""
    return encoding.with_line_totals(Snapshot(spark, data_dir).pending)


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each logged event to its message key and JSON value, both as strings."""
    records = encoding.encode(Snapshot(spark, data_dir).log)
    return records.selectExpr(
        "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )


def sink_keyed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending events and count the messages and distinct partitions per non-null key."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    publish_pending(snapshot.pending, topic)
    grouped_by_key = (
        topic.read()
        .where("msg_key IS NOT NULL")
        .groupBy(F.col("msg_key").cast("string").alias("msg_key"))
    )
    return grouped_by_key.agg(
        F.count("*").alias("messages"),
        F.count_distinct("msg_partition").alias("partitions_used"),
    )


def source_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and summarize the messages per partition."""
    snapshot = Snapshot(spark, data_dir)
    return _replay_upserts(
        snapshot,
        _summarize_partitions(snapshot.topic.read_stream()),
        TOPIC_PARTITION_KEY,
    )


def project_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each message's Kafka position and send time using the tables' lineage column names."""
    return decoding.with_lineage(Snapshot(spark, data_dir).messages).select(
        *decoding.LINEAGE_FIELDS
    )


def parse_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's key into a string and its value into typed fields."""
    events = decoding.decode(Snapshot(spark, data_dir).messages, keep=["msg_key"])
    return events.select(
        wire.decode_key(F.col("msg_key")).alias("message_key"), *EVENT_FIELDS
    )


def flatten_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into a row with its Kafka position and the ten event fields."""
    return decoding.decode(Snapshot(spark, data_dir).messages).select(
        *POSITION_KEY, *EVENT_FIELDS
    )


def filter_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass the event log filter."""
    return flatten_event(spark, data_dir).where(rules.passes_event_log_filter())


def filter_paid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass the sales filter, which does not validate the unit price."""
    return flatten_event(spark, data_dir).where(rules.passes_sales_filter())


def split_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by reason and field."""
    rejects = decoding.rejected(
        decoding.decode_and_validate(Snapshot(spark, data_dir).messages)
    )
    return rejects.groupBy("reason", "field_name").agg(F.count("*").alias("messages"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message and violated table constraint."""
    return flatten_event(spark, data_dir).select(
        *POSITION_KEY, F.explode(rules.violated_rules()).alias("rule_name")
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events and exclude those already in the raw table."""
    snapshot = Snapshot(spark, data_dir)
    events = materialize(decoding.decode_storable_events(snapshot.messages)).frame
    return deduplicate_new_rows(events, snapshot.raw).select(
        *EVENT_FIELDS, *POSITION_KEY
    )


def stamp_load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append logged events to a new log and count rows, distinct ids and load timestamps per batch and partition."""
    snapshot = Snapshot(spark, data_dir)
    event_log = snapshot.new_table(specs.EVENT_LOG)
    event_log.append(snapshot.log, batch_id=0)
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("ids"),
        F.count("loaded_at").alias("timed"),
    ]
    return (
        event_log.read().groupBy("spark_batch_id", *TOPIC_PARTITION_KEY).agg(*agg_exprs)
    )


def sink_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert logged events into the raw table, ignoring conflicts, and return the updated table."""
    snapshot = Snapshot(spark, data_dir)
    raw_table = snapshot.copy_of(specs.RAW_EVENTS)
    raw_table.insert_new(snapshot.log)
    return raw_table.read().select(*EVENT_FIELDS, *POSITION_KEY)


def sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's exact per-minute totals into the mart and return the updated mart."""
    snapshot = Snapshot(spark, data_dir)
    mart = snapshot.copy_of(specs.MINUTE_SALES)
    mart.upsert(windows.aggregate_sales_exact(_decode_sales(snapshot)))
    return mart.read().select(*WINDOW_KEY, *SALES_METRICS)


def scan_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log as a table with its declared schema."""
    return Snapshot(spark, data_dir).copy_of(specs.EVENT_LOG).read()


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    snapshot = Snapshot(spark, data_dir)
    return stored.table_checks(snapshot.raw, snapshot.log, snapshot.mart).select(
        "table_name", "row_count"
    )


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's ten most recent one-minute sales windows, which may not be in the mart yet."""
    return stored.latest_windows(
        windows.aggregate_sales_exact(_decode_sales(Snapshot(spark, data_dir)))
    )


def project_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and sale count of each one-minute window with sales on the topic."""
    return windows.aggregate_by_window(
        _decode_sales(Snapshot(spark, data_dir)), [F.count("*").alias("sale_count")]
    )


def agg_orders_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's approximate distinct order count per minute alongside the exact count."""
    agg_exprs = [
        metrics.approx_order_count(),
        metrics.orders_count().alias("exact_orders"),
    ]
    return windows.aggregate_by_window(
        _decode_sales(Snapshot(spark, data_dir)), agg_exprs
    )


def agg_items_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of items sold per minute."""
    return windows.aggregate_by_window(
        _decode_sales(Snapshot(spark, data_dir)), [metrics.items_count()]
    )


def agg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per minute."""
    return windows.aggregate_by_window(
        _decode_sales(Snapshot(spark, data_dir)), [metrics.revenue()]
    )


def stream_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items and revenue over one-minute tumbling windows in a stream with no watermark."""
    snapshot = Snapshot(spark, data_dir)
    sales = decoding.sales(snapshot.topic.read_stream())
    return _replay_upserts(
        snapshot,
        windows.aggregate_by_window(sales, [metrics.items_count(), metrics.revenue()]),
        WINDOW_KEY,
    )


def stream_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of valid events per status. Each micro-batch emits only the updated totals."""
    snapshot = Snapshot(spark, data_dir)
    events = decoding.decode(snapshot.topic.read_stream()).where(
        rules.passes_event_log_filter()
    )
    totals = events.groupBy("status").agg(
        F.count("*").alias("events"), metrics.amount("line_total").alias("amount")
    )
    return _replay_upserts(snapshot, totals, ("status",))


def stream_append_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid events to a Parquet directory with a stateless stream and read them back."""
    snapshot = Snapshot(spark, data_dir)
    path = f"{snapshot.scratch}/valid_events"
    events = (
        decoding.decode(snapshot.topic.read_stream())
        .where(rules.passes_event_log_filter())
        .select(*POSITION_KEY, *EVENT_FIELDS)
    )
    start_append_stream(
        events,
        path,
        job="valid_events",
        checkpoint=snapshot.checkpoint,
        trigger=BACKLOG_TRIGGER,
    ).awaitTermination()
    return spark.read.schema(events.schema).parquet(path)


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize partitions, restarting from the checkpoint after each delivery. Each message is counted exactly once."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    partition_stats = _summarize_partitions(topic.read_stream())
    table = snapshot.new_table(
        TableSpec("received", partition_stats.schema, TOPIC_PARTITION_KEY)
    )
    replay_with_restarts(
        snapshot.messages, topic, _make_upsert_starter(snapshot, partition_stats, table)
    )
    return table.read()


def _decode_sales(snapshot: Snapshot) -> DataFrame:
    return decoding.sales(snapshot.messages, ["order_id"])


def _summarize_partitions(messages: DataFrame) -> DataFrame:
    return (
        decoding.with_lineage(messages)
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
        )
    )


def _replay_upserts(
    snapshot: Snapshot, totals: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    table = snapshot.new_table(TableSpec("totals", totals.schema, key_columns))
    _make_upsert_starter(snapshot, totals, table)(
        trigger=BACKLOG_TRIGGER
    ).awaitTermination()
    return table.read()


def _make_upsert_starter(
    snapshot: Snapshot, totals: DataFrame, table: Table
) -> Callable[..., StreamingQuery]:
    return partial(
        start_stream,
        totals,
        make_upsert_writer(table),
        job=table.spec.name,
        checkpoint=snapshot.checkpoint,
        mode="update",
        state=StateSize.FEW_ROWS,
    )
