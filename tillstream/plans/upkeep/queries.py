"""Queries that run the maintenance jobs against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import consolidation, retention
from tillstream.jobs.archive import archive_by_day
from tillstream.jobs.backfill import backfill_minute_sales
from tillstream.jobs.compaction import snapshot_latest_per_key
from tillstream.jobs.offsets_import import import_offsets
from tillstream.jobs.publishing import republish
from tillstream.jobs.quarantine import recover_rejects
from tillstream.operators import decoding
from tillstream.operators.ordered import SortedGroups, count_before
from tillstream.reports.stored import get_rows_added_since
from tillstream.schemas import EVENT_FIELDS, POSITION_KEY, SALES_METRICS, WINDOW_KEY
from tillstream.sources.snapshot import Snapshot
from tillstream.tables import specs


def minute_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart with exact totals from the event log and return it with each window's merge action.

    Corrects for sales that the streaming job dropped as late or double-counted. The action is ``inserted``,
    ``replaced``, ``unchanged``, or ``kept`` if the log has no sales in the window.
    """
    snapshot = Snapshot(spark, data_dir)
    mart = backfill_minute_sales(snapshot.log, snapshot.copy_of(specs.MINUTE_SALES))
    return mart.select(*WINDOW_KEY, *SALES_METRICS, "merge_action")


def event_log_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event log from the raw table and return the outcome for each missing event.

    Fills gaps left by outages. The outcome is ``inserted``, or ``position_taken`` if another event has the
    same Kafka position, in which case the conflicting event is identified.
    """
    snapshot = Snapshot(spark, data_dir)
    return consolidation.repair_event_log(
        snapshot.raw, snapshot.copy_of(specs.EVENT_LOG)
    )


def merge_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both event tables, keeping the earliest stored row on an event id or Kafka position conflict.

    Returns one row per retained event, with its source table, so one of the tables can be retired. This is
    equivalent to inserting all rows in the order they were stored and ignoring conflicts.
    """
    snapshot = Snapshot(spark, data_dir)
    merged = snapshot.new_table(consolidation.MERGED_EVENTS)
    consolidation.merge_event_tables(
        snapshot.raw,
        snapshot.log,
        merged,
        snapshot.new_table(consolidation.SKIPPED_EVENTS),
    )
    return merged.read()


def reject_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages and return the events added to the raw table.

    Returns one row per recovered event, at its original Kafka position. Repairs are limited to unwrapping
    array-wrapped or string-encoded events and unquoting integers. If the event also arrived intact, the
    intact copy takes precedence.
    """
    snapshot = Snapshot(spark, data_dir)
    raw_table = snapshot.copy_of(specs.RAW_EVENTS)
    recover_rejects(snapshot.messages, snapshot.new_table(specs.QUARANTINE), raw_table)
    return get_rows_added_since(raw_table.read(), snapshot.raw).select(
        *EVENT_FIELDS, *POSITION_KEY
    )


def republish_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the raw table to a new topic and read it back with a per-key sequence number.

    Gives new consumers the history that the broker no longer retains. An order's events share a partition
    and are ordered by event time, so ``key_sequence`` follows the order's lifecycle.
    """
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    republish(snapshot.raw, topic)
    numbered_messages = (
        SortedGroups.of(topic.read(), ["msg_key"], ["msg_offset"])
        .scan(earlier=count_before())
        .rows
    )
    events = decoding.decode(numbered_messages, keep=["msg_key", "earlier"])
    return events.selectExpr(
        "string(msg_key) AS msg_key", "earlier + 1 AS key_sequence", *EVENT_FIELDS
    )


def event_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log to a new archive and return its manifest.

    The archive is partitioned by event date, for low-cost long-term storage. Each date's manifest row is
    computed from the written files, and the total row count must match the log's.
    """
    snapshot = Snapshot(spark, data_dir)
    return archive_by_day(snapshot.log, f"{snapshot.scratch}/archive")


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each non-deleted key, as in log compaction.

    New consumers can bootstrap from this instead of the full topic. A tombstone (null value) deletes its key,
    messages without a key are excluded, and ``superseded`` counts the key's earlier messages in the partition.
    """
    snapshot = Snapshot(spark, data_dir)
    latest_messages = snapshot_latest_per_key(
        snapshot.messages, f"{snapshot.scratch}/latest_per_key"
    )
    return decoding.with_lineage(latest_messages).select(
        *decoding.LINEAGE_FIELDS, "msg_key", "msg_value", "superseded"
    )


def consumer_offsets_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the consumer groups' exported commits and return the raw landing job's starting offsets.

    Returns one row per group and partition, for review before a cutover. Each row indicates whether the
    latest commit was usable, or why the start falls back to the earliest offset or is unavailable.
    """
    snapshot = Snapshot(spark, data_dir)
    return import_offsets(
        snapshot.path_of(specs.OFFSET_COMMITS.name),
        snapshot.topic,
        snapshot.new_table(specs.OFFSET_COMMITS),
    )


def raw_table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move finished orders past the two-week retention period to cold storage and summarize both tables.

    Returns one row per received date. An order's events are moved together or not at all. ``resends_blocked``
    counts the topic messages that would be re-ingested without deduplication against the cold table.
    """
    snapshot = Snapshot(spark, data_dir)
    raw_table = snapshot.copy_of(specs.RAW_EVENTS)
    cold_table = snapshot.new_table(retention.COLD_EVENTS)
    retention.move_expired_orders(raw_table, cold_table)
    return retention.retention_summary(
        raw_table.read(), cold_table.read(), snapshot.messages
    )
