"""Quarantine invalid messages and recover those that only have serialization errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules, wire
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join, prefilter_by_keys
from tillstream.schemas import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    TIMESTAMP,
    POSITION_KEY,
    POSITION_COLUMNS,
    TEXT,
    build_schema,
)
from tillstream.tables import REMOVED, Table, TableSpec
from tillstream.workspace import cached, materialize

ACCEPTED_MESSAGES = TableSpec(
    "accepted_messages",
    build_schema(
        {**POSITION_COLUMNS, "kafka_timestamp": TIMESTAMP, **EVENT_COLUMNS},
        nullable=("city",),
    ),
    key=POSITION_KEY,
)

_INTEGER_FIELDS = ("order_id", "customer_id", "product_id", "quantity")


def split_messages(
    messages_df: DataFrame, accepted_table: Table, quarantine_table: Table
) -> None:
    """Route each message position to either the accepted or the quarantine table. Reruns are idempotent."""
    with cached(decoding.decode_and_validate(messages_df)) as validated:
        accepted_table.upsert(decoding.select_storable(validated.frame).distinct())
        quarantine_table.upsert(decoding.rejected(validated.frame))


def repair_rejected_events(rejected_df: DataFrame) -> DataFrame:
    """Return the quarantined rows that are storable after repair, with their event fields.

    Only two safe repairs are applied: unwrapping an event from a single-element array or a JSON
    string, and casting quoted digit strings to integers. No other values are inferred.
    """
    payloads_df = rejected_df.withColumn(
        "text", wire.unwrap_payload(F.col("payload").cast("string"))
    )
    events_df = _coerce_quoted_integers(
        decoding.with_event_fields(payloads_df, F.col("text")), "text"
    )
    return decoding.with_canonical_id(
        events_df.where(rules.passes_table_rules())
    ).select(*rejected_df.columns, *EVENT_FIELDS)


def _coerce_quoted_integers(events_df: DataFrame, json_col: str) -> DataFrame:
    """Fill null integer fields whose values in ``json_col`` are quoted strings of ASCII digits."""
    raw_fields = wire.parse_payload(json_col, dict.fromkeys(_INTEGER_FIELDS, TEXT))
    coerced_cols = {}
    for name in _INTEGER_FIELDS:
        raw_value = F.col("as_sent")[name]
        coerced_cols[name] = F.coalesce(
            name,
            F.when(raw_value.rlike(r"^[0-9]+\z"), raw_value).try_cast(
                EVENT_COLUMNS[name]
            ),
        )
    return (
        events_df.withColumn("as_sent", F.explode(F.array(raw_fields)))
        .withColumns(coerced_cols)
        .drop("as_sent")
    )


def replay_rejects(
    quarantine_table: Table,
    raw_table: Table,
    sent_intact: DataFrame,
    cold_table: Table | None = None,
) -> int:
    """Insert repairable messages into the raw table and delete them from quarantine. Returns the number inserted.

    Events whose id appears in ``sent_intact`` are skipped in favor of that copy, which needed no repair.
    Events already moved to ``cold_table`` are not reinserted.
    Inserts happen before deletes, so a run that fails in between is safe to retry.
    """
    repaired = materialize(
        repair_rejected_events(quarantine_table.read()).where(
            decoding.first_rejected_field(raw_table.refuses).isNull()
        )
    )
    intact_ids = materialize(
        prefilter_by_keys(
            sent_intact.select("event_id"), repaired, ["event_id"]
        ).distinct()
    )
    missing_df = materialize(
        lookup_join(
            repaired.frame,
            intact_ids,
            ["event_id"],
            "left_anti",
            keys_from=repaired.frame,
        )
    ).frame
    inserted_count = raw_table.insert_new(
        cold_table.not_stored(missing_df) if cold_table else missing_df
    )
    quarantine_table.upsert(repaired.frame.withColumn(REMOVED, F.lit(True)))
    return inserted_count


def recover_rejects(
    messages_df: DataFrame, quarantine_table: Table, raw_table: Table
) -> int:
    """Quarantine invalid messages and replay them immediately, decoding the topic only once."""
    with cached(
        decoding.decode_and_validate(messages_df).select(
            *POSITION_KEY, "event_id", "storable", "payload"
        )
    ) as validated:
        quarantine_table.upsert(decoding.rejected(validated.frame))
        return replay_rejects(
            quarantine_table,
            raw_table,
            sent_intact=decoding.select_storable(validated.frame),
        )
