"""Queries that run the monitoring reports against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.membership import BloomFilter
from tillstream.reports import (
    consumers,
    gaps,
    ingestion,
    lateness,
    reconciliation,
    sketches,
    stored,
    topic,
)
from tillstream.sources.snapshot import Snapshot
from tillstream.tables.specs import EVENT_LOG, MINUTE_SALES, RAW_EVENTS


def stored_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, time range and freshness of the three tables.

    Returns one row per table, treating a missing table as empty. Check this first if an ingestion job may
    have stopped.
    """
    snapshot = Snapshot(spark, data_dir)
    return stored.table_checks(
        *(
            snapshot.copy_of(spec).read()
            for spec in (RAW_EVENTS, EVENT_LOG, MINUTE_SALES)
        )
    )


def latest_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the sales mart.

    A quick check that sales are arriving. ``recency`` is 1 for the latest window, and missing minutes are
    not filled in.
    """
    return stored.latest_windows(Snapshot(spark, data_dir).mart)


def rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event log writes per micro-batch, to identify catch-up batches and stalls.

    Returns one row per load date and batch id, since batch ids reset with a new checkpoint.
    """
    return stored.rows_per_batch(Snapshot(spark, data_dir).log)


def stored_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw events with an incorrect total, an unknown status, a future timestamp or a blank city.

    Returns one row per event and finding. All four pass the table constraints but distort downstream reports.
    ``total_excess`` is the line total minus quantity times price.
    """
    return stored.event_audit(Snapshot(spark, data_dir).raw)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling in the event log to its most common variant.

    Reports match city names exactly. Join to this mapping to normalize case, padding and Unicode form.
    """
    return stored.city_spellings(Snapshot(spark, data_dir).log)


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion latency for each event table, to show when a job fell behind.

    Returns one row per table and load hour, with exact percentiles and the number of events whose latency
    exceeded two minutes.
    """
    snapshot = Snapshot(spark, data_dir)
    return stored.load_latency(snapshot.raw, snapshot.log)


def stored_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from each event table, to distinguish skipped messages from outages.

    Returns one row per gap between two stored offsets of a partition. ``in_other_table`` counts the missing
    offsets present in the other table, which indicates whether the gap can be backfilled from it.
    """
    snapshot = Snapshot(spark, data_dir)
    return gaps.offset_gaps(snapshot.raw, snapshot.log)


def mart_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart with the event log by minute, to determine whether a backfill is needed.

    Returns one row per minute present in either table within the mart's time range. The result is ``match``,
    ``differs``, ``mart_only`` or ``log_only``. The approximate order count is not compared.
    """
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_mart_with_log(snapshot.mart, snapshot.log)


def raw_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table with the event log and return the mismatched events.

    Both are loaded from the same topic, so each mismatch indicates a failover or a correction. The result is
    ``raw_only``, ``log_only`` or ``differs``, with the names of the mismatched columns.
    """
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_raw_with_log(snapshot.raw, snapshot.log)


def lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid messages below the raw landing job's committed offsets whose events were not stored.

    Returns one row per Kafka position. The job will not consume these again, so they must be replayed.
    ``position_taken`` flags messages whose position conflicts with another stored event.
    """
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.lost_messages(
        snapshot.messages, snapshot.commits, snapshot.raw
    )


def revenue_gap_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the mart's excess revenue over the event tables by hour and cause.

    Four components sum to the mart's revenue: broker redeliveries, sales rejected by both event tables,
    resent events, and the remaining valid sales.
    """
    return reconciliation.revenue_gap(Snapshot(spark, data_dir).messages)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each table constraint and how many of them pass the jobs' filters.

    Returns one row for each of the 13 constraints, evaluated over Kafka positions with a JSON object payload.
    Violations that pass the event log filter are quarantined, while those that pass the sales filter may be
    counted as revenue.
    """
    return ingestion.constraint_violations(Snapshot(spark, data_dir).messages)


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records the raw landing job would insert, skip or reject, by partition and cause.

    This is a dry run and writes nothing. Each topic record is assigned one cause: ``not_storable``,
    ``id_stored``, ``position_stored``, ``seen_earlier`` or ``new``.
    """
    snapshot = Snapshot(spark, data_dir)
    return ingestion.ingest_outcomes(snapshot.messages, snapshot.raw)


def pending_event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending events that would be stored, skipped or rejected if published now.

    Returns one row per cause, so errors can be fixed before they reach the topic. An invalid event is counted
    under the first rule it violates.
    """
    snapshot = Snapshot(spark, data_dir)
    return ingestion.pending_outcomes(snapshot.pending, snapshot.raw)


def future_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events timestamped after their send time and flag those that can make the mart drop on-time sales.

    Returns one row per Kafka position. Producer clock skew is harmless in the event tables, but a sale dated
    two minutes or more past the end of its send minute advances the watermark and closes that window early.
    """
    return lateness.future_dated_events(Snapshot(spark, data_dir).messages)


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that arrived in their partition after a newer event for the same order.

    Returns one row per Kafka position, with the maximum preceding event time. Shows how often a consumer
    relying on arrival order would derive the wrong order status.
    """
    return lateness.out_of_order_events(Snapshot(spark, data_dir).messages)


def batch_sizes_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the typical and maximum micro-batch size per candidate trigger interval, for cluster sizing.

    Returns one row per interval, from one second to five minutes. Messages are batched by send time, and
    empty batches are excluded.
    """
    return topic.batch_sizes(Snapshot(spark, data_dir).messages)


def orders_estimate_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in the mart's approximate order counts at each candidate precision.

    Returns one row per precision, computed over all minutes in the event log. Use it to tune the minute sales
    job's ``orders_error``; higher precision requires more state.
    """
    return sketches.orders_estimate_errors(Snapshot(spark, data_dir).log)


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales and revenue the mart would drop at each candidate watermark delay.

    Returns one row per delay, from zero to one hour, assuming a ten-second trigger. A longer delay drops
    fewer sales but keeps more windows open.
    """
    return lateness.lateness_tradeoff(Snapshot(spark, data_dir).messages)


def seen_event_screen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the topic's event ids against a saved Bloom filter of the raw table's ids.

    Returns one row per storable event id. An id not flagged ``maybe_stored`` is definitely new and needs no
    further check. The false positive rate is about 0.1%.
    """
    snapshot = Snapshot(spark, data_dir)
    filter_path = f"{snapshot.scratch}/stored_ids"
    BloomFilter.of(snapshot.raw, "event_id").save(filter_path)
    return ingestion.screen_event_ids(
        snapshot.messages, BloomFilter.load(spark, filter_path)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag on each partition.

    Returns one row per group and partition, with the count and age of unconsumed messages. Lag is based on
    the latest commit, not the highest. A commit is ``expired`` if it precedes the partition's earliest offset.
    """
    snapshot = Snapshot(spark, data_dir)
    return consumers.consumer_lag(snapshot.messages, snapshot.commits)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consumer group offset rewinds, which explain bursts of duplicates.

    Returns one row per commit whose offset is lower than the group's previous commit on that partition.
    """
    return consumers.consumer_rewinds(Snapshot(spark, data_dir).commits)


def consumer_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely outages, where a consumer group made no commits for more than 30 minutes.

    Returns one row per group and pause, considering commits on all partitions. ``resumed_at`` is null if the
    group has not resumed.
    """
    return consumers.consumer_pauses(Snapshot(spark, data_dir).commits)


def replay_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's starting offset for recomputing sales from a given hour onward.

    Returns one row for each hour with sales and each partition with sales in or after that hour. Unlike
    seeking by send time, these offsets also cover future-dated sales.
    """
    return consumers.replay_offsets(Snapshot(spark, data_dir).messages)


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, redeliveries and key skew for each partition.

    Returns one row per partition, to identify bottleneck partitions and producers that do not key messages
    by order id. Redelivered messages are counted once.
    """
    return topic.partition_health(Snapshot(spark, data_dir).messages)


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were sent more than once and check whether the duplicates match.

    Returns one row per event id found at multiple Kafka positions. A single version indicates a harmless
    retry. Multiple versions conflict, and the tables store only one of them.
    """
    return topic.resent_events(Snapshot(spark, data_dir).messages)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in message payloads to detect schema drift.

    Returns one row per top-level key and type, with first-seen and last-seen times. Reveals added fields,
    renames and type changes, which decoding would silently ignore or convert to null.
    """
    return topic.schema_drift(Snapshot(spark, data_dir).messages)


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, customers and products that each account for about 1% or more of the topic.

    Returns one row per field and value, estimated with a fixed-size sketch. These hot keys would cause task
    skew in a standard join or window.
    """
    return topic.hot_keys(Snapshot(spark, data_dir).messages)
