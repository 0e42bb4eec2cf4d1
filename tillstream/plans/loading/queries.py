"""Queries that run the publisher and the ingestion jobs against a snapshot."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.deployment import Deployment
from tillstream.functions import metrics, utc, wire
from tillstream.jobs.load_all import publish_and_load
from tillstream.jobs.publishing import publish_pending
from tillstream.jobs.quarantine import ACCEPTED_MESSAGES, split_messages
from tillstream.operators import decoding
from tillstream.reports.ingestion import summarize_landing_run
from tillstream.reports.stored import get_rows_added_since
from tillstream.schemas import (
    EVENT_FIELDS,
    TOPIC_PARTITION_KEY,
    POSITION_KEY,
    SALES_METRICS,
    WINDOW_KEY,
)
from tillstream.sources.snapshot import Snapshot
from tillstream.streaming.event_log import start_event_log
from tillstream.streaming.exact_sales import start_exact_rebuild
from tillstream.streaming.late_sales import LATE_SALES, start_late_sales
from tillstream.streaming.replay import CrashInjector, replay_live, replay_with_restarts
from tillstream.streaming.runner import BACKLOG_TRIGGER, run_concurrently
from tillstream.tables import specs
from tillstream.tables.database import scratch_database
from tillstream.workspace import materialize


def event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic backlog into the event log and return the updated log.

    Returns one row per event id, with the source message's Kafka position and send time for lineage back to
    the broker. Existing rows are never updated, and new events are deduplicated by keeping the lowest
    position.
    """
    snapshot = Snapshot(spark, data_dir)
    event_log = snapshot.copy_of(specs.EVENT_LOG)
    start_event_log(
        snapshot.topic, event_log, snapshot.checkpoint, trigger=BACKLOG_TRIGGER
    ).awaitTermination()
    return event_log.read().select(*EVENT_FIELDS, *decoding.LINEAGE_FIELDS)


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending events to a new topic and read them back as both text and decoded fields.

    Returns one row per pending event, valid or not, showing what consumers will receive. Prices are rounded
    to cents before line totals are derived, and messages are keyed by order id.
    """
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    publish_pending(snapshot.pending, topic)
    return decoding.decode(topic.read(), keep=["msg_key", "msg_value"]).selectExpr(
        "kafka_topic AS msg_topic",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
        *EVENT_FIELDS,
    )


def publish_and_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending events to a new topic, load three new tables and return the run totals.

    An end-to-end smoke test with a single-row result. The raw table and the event log should have the same
    event count, and all remaining messages should be rejects or duplicates.
    """
    snapshot = Snapshot(spark, data_dir)
    return publish_and_load(
        snapshot.pending,
        Deployment(snapshot.new_topic(), snapshot.scratch, snapshot.checkpoint),
    )


def decode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message, valid or not, into a typed event with its key and lineage.

    Returns one row per topic record, for inspecting producer output. Unparseable values become null, and all
    ten event fields are null if the payload is not a JSON object.
    """
    events = decoding.decode(Snapshot(spark, data_dir).messages, keep=["msg_key"])
    return events.select(
        *decoding.LINEAGE_FIELDS,
        wire.decode_key(F.col("msg_key")).alias("message_key"),
        *EVENT_FIELDS,
    )


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their rejection reason and original payload.

    Returns one row per Kafka position, so the producer can be notified and the message replayed. The reason
    is the most fundamental validation failure (``not_object``, ``missing_key``, ``bad_value``,
    ``bad_event_id`` or ``out_of_range``), reported with the first affected field.
    """
    snapshot = Snapshot(spark, data_dir)
    quarantine = snapshot.new_table(specs.QUARANTINE)
    split_messages(snapshot.messages, snapshot.new_table(ACCEPTED_MESSAGES), quarantine)
    return quarantine.read()


def late_sales_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving sales dropped by a mart that is loaded in hourly batches.

    Returns one row per Kafka position, with the cutoff its minute window missed and the number of copies, so
    the missing revenue can be backfilled.
    """
    snapshot = Snapshot(spark, data_dir)
    late_sales = snapshot.new_table(LATE_SALES)
    start_late_sales(
        snapshot.topic, late_sales, snapshot.checkpoint, trigger=BACKLOG_TRIGGER
    ).awaitTermination()
    return late_sales.read()


def minute_sales_exact_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new sales mart with deduplicated events and exact order counts.

    Returns one row per minute, for when accuracy matters more than latency. Late sales are never dropped,
    and sales are deduplicated by event id, keeping the lowest Kafka position.
    """
    snapshot = Snapshot(spark, data_dir)
    mart = snapshot.new_table(specs.MINUTE_SALES)
    start_exact_rebuild(
        snapshot.topic, mart, snapshot.checkpoint, trigger=BACKLOG_TRIGGER
    ).awaitTermination()
    return mart.read().select(*WINDOW_KEY, *SALES_METRICS)


def event_log_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a new event log by delivery hour and partition after recovery from an injected crash.

    Simulates the worst case: a crash between a write and its commit. The batch is replayed on restart and
    the write must be idempotent, so the totals match those of an uninterrupted run.
    """
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    event_log = snapshot.new_table(specs.EVENT_LOG)
    replay_live(
        snapshot.messages,
        topic,
        partial(
            start_event_log,
            topic,
            event_log,
            snapshot.checkpoint,
            report=CrashInjector(),
        ),
    )
    delivery_hour = utc.floor_to_period("kafka_timestamp", utc.HOUR).alias(
        "delivery_hour"
    )
    return (
        event_log.read()
        .groupBy(delivery_hour, *TOPIC_PARTITION_KEY)
        .agg(
            F.count("*").alias("rows_stored"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            metrics.amount("line_total").alias("amount"),
        )
    )
