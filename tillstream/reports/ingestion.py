"""Ingestion reports: constraint violations and counts of inserted, skipped and rejected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import offsets, rules, wire
from tillstream.operators import decoding
from tillstream.operators.encoding import with_line_totals
from tillstream.operators.joins import lookup_join
from tillstream.operators.membership import BloomFilter
from tillstream.operators.padding import pad_with_null_rows
from tillstream.operators.positions import PositionSet
from tillstream.schemas import TOPIC_PARTITION_KEY, POSITION_KEY
from tillstream.workspace import MeasuredFrame


def constraint_violations(messages: DataFrame) -> DataFrame:
    """Count the JSON objects that violate each table rule, and how many of those pass each job's filter."""
    invalid = decoding.decode_and_validate(messages).where("NOT storable").distinct()
    flagged = invalid.select(
        wire.top_level_keys(F.col("payload").cast("string"))
        .isNotNull()
        .alias("violations"),
        rules.passes_event_log_filter().alias("pass_log_filter"),
        rules.passes_sales_filter().alias("pass_sales_filter"),
        F.explode(rules.violated_rules()).alias("rule_name"),
    )
    counts = [
        F.count_if(flag).alias(flag)
        for flag in ("violations", "pass_log_filter", "pass_sales_filter")
    ]
    return (
        pad_with_null_rows(flagged, "rule_name", rules.TABLE_RULES)
        .groupBy("rule_name")
        .agg(*counts)
    )


def ingest_outcomes(messages: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Count the records raw landing would insert, skip or reject, by partition and cause. Nothing is written."""
    stored_positions = PositionSet.of(
        raw_events, within=decoding.with_lineage(messages)
    )
    # Pre-aggregate to at most two rows per event and partition, however often the event was sent.
    per_event = (
        stored_positions.mark(
            decoding.decode(messages).select(*POSITION_KEY, _storable_id()),
            "position_stored",
        )
        .groupBy("event_id", *TOPIC_PARTITION_KEY, "position_stored")
        .agg(F.count("*").alias("records"))
        .join(
            raw_events.selectExpr("event_id", "true AS id_stored"), "event_id", "left"
        )
    )
    cause = (
        F.when(F.isnull("event_id"), "not_storable")
        .when(F.col("id_stored"), "id_stored")
        .when(F.col("position_stored"), "position_stored")
        .otherwise("seen_earlier")
    )
    dedup_window = Window.partitionBy("event_id").orderBy(
        "position_stored", *TOPIC_PARTITION_KEY
    )
    has_new = (cause == "seen_earlier") & (F.row_number().over(dedup_window) == 1)
    return _count_outcomes(
        per_event.withColumns({"cause": cause, "has_new": has_new}), TOPIC_PARTITION_KEY
    )


def pending_outcomes(pending_events: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Preview raw landing outcomes for pending events. An invalid event counts under the first rule it violates."""
    per_event = (
        with_line_totals(pending_events)
        .groupBy(_storable_id(), F.get(rules.violated_rules(), 0).alias("broken_rule"))
        .agg(F.count("*").alias("records"))
        .join(
            raw_events.selectExpr("event_id", "true AS id_stored"), "event_id", "left"
        )
    )
    cause = F.coalesce(
        "broken_rule", F.when(F.col("id_stored"), "id_stored"), F.lit("seen_earlier")
    )
    return _count_outcomes(
        per_event.withColumns({"cause": cause, "has_new": cause == "seen_earlier"})
    )


def _storable_id() -> Column:
    return F.when(rules.passes_table_rules(), F.lower("event_id")).alias("event_id")


def _count_outcomes(per_event: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum ``records`` by outcome and ``cause``. Where ``has_new`` is true, one of the records counts as inserted."""
    outcomes = per_event.withColumn(
        "inserted", F.col("has_new").cast("long")
    ).selectExpr(
        *group_cols,
        """stack(2, 'inserted', 'new', inserted,
                    IF(event_id IS NULL, 'invalid', 'duplicate_skipped'), cause, records - inserted)
           AS (outcome, cause, records)""",
    )
    return (
        outcomes.where("records > 0")
        .groupBy(*group_cols, "outcome", "cause")
        .agg(F.sum("records").alias("records"))
    )


def summarize_landing_run(
    messages: DataFrame,
    start_offsets: MeasuredFrame,
    end_offsets: DataFrame,
    inserted: DataFrame,
    quarantined: DataFrame,
) -> DataFrame:
    """Summarize a landing run between two sets of committed offsets, per partition.

    ``inserted`` and ``quarantined`` are the rows that the run wrote; every other message that it read
    was a duplicate.
    """
    written = inserted.selectExpr(*TOPIC_PARTITION_KEY, "true AS stored").union(
        quarantined.selectExpr(*TOPIC_PARTITION_KEY, "false")
    )
    outcomes = written.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.count_if("stored").alias("inserted"),
        F.count_if(~F.col("stored")).alias("invalid"),
    )
    summary = _count_messages_read(messages, start_offsets).join(
        outcomes, list(TOPIC_PARTITION_KEY), "left"
    )
    summary = summary.fillna(0, ["inserted", "invalid"]).join(
        end_offsets, list(TOPIC_PARTITION_KEY), "left"
    )
    skipped_expr = "read - inserted - invalid AS duplicate_skipped"
    return summary.selectExpr(
        *TOPIC_PARTITION_KEY,
        "resume_offset",
        "inserted",
        skipped_expr,
        "invalid",
        "next_offset",
    )


def _count_messages_read(
    messages: DataFrame, start_offsets: MeasuredFrame
) -> DataFrame:
    """Return each partition's ``resume_offset`` and the number of distinct offsets ``read`` from there onward."""
    positions = decoding.with_lineage(messages).select(*POSITION_KEY)
    with_start_offsets = lookup_join(
        positions, start_offsets, TOPIC_PARTITION_KEY, "left", keys_from=positions
    )
    was_read = F.expr("next_offset IS NULL OR kafka_offset >= next_offset")
    return (
        with_start_offsets.groupBy(
            *TOPIC_PARTITION_KEY,
            F.col("next_offset").alias("resume_offset"),
            offsets.word("kafka_offset"),
        )
        .agg(offsets.bits("kafka_offset", was_read).alias("bits"))
        .groupBy(*TOPIC_PARTITION_KEY, "resume_offset")
        .agg(F.sum(F.bit_count("bits")).alias("read"))
    )


def screen_event_ids(messages: DataFrame, stored_ids: BloomFilter) -> DataFrame:
    """Count distinct positions per storable event id, and flag the ids that the Bloom filter may contain."""
    events = (
        decoding.decode_storable_events(messages)
        .groupBy("event_id")
        .agg(F.count_distinct(*POSITION_KEY).alias("positions"))
    )
    return stored_ids.screen(events, "event_id", "maybe_stored")
