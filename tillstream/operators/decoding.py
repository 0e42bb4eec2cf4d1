"""Decode topic messages into typed order events. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillstream.functions import rules, wire
from tillstream.functions.lifecycle import has_status
from tillstream.schemas import EVENT_COLUMNS, EVENT_FIELDS, POSITION_KEY, TEXT

LINEAGE_FIELDS = (*POSITION_KEY, "kafka_timestamp")
_LINEAGE_COLUMN_MAP = dict(
    zip(("msg_topic", "msg_partition", "msg_offset", "msg_timestamp"), LINEAGE_FIELDS)
)

# Evaluates to true for strings that the target table cannot store.
RejectPredicate = Callable[[Column], Column]


def with_lineage(messages: DataFrame) -> DataFrame:
    """Rename the message topic, partition, offset and timestamp to the tables' lineage column names."""
    return messages.withColumnsRenamed(_LINEAGE_COLUMN_MAP)


def with_event_fields(
    df: DataFrame, json_col: Column, fields: Collection[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse ``json_col`` and add the requested event ``fields`` as columns.

    The parsed struct is expanded with a generator. With a plain projection, Spark would inline the
    parse expression into every downstream filter and parse each payload several times.
    """
    column_types = {
        name: dtype for name, dtype in EVENT_COLUMNS.items() if name in fields
    }
    decimal_types = {
        name: dtype
        for name, dtype in column_types.items()
        if isinstance(dtype, DecimalType)
    }
    events = df.select(
        "*",
        F.inline(
            F.array(
                wire.parse_payload(
                    json_col, column_types | dict.fromkeys(decimal_types, TEXT)
                )
            )
        ),
    )
    if decimal_types:
        rounded = F.struct(
            *(
                wire.amount(name, dtype, json_col).alias(name)
                for name, dtype in decimal_types.items()
            )
        )
        events = events.withColumn("_amounts", F.explode(F.array(rounded)))
        events = events.withColumns(
            {name: F.col("_amounts")[name] for name in decimal_types}
        ).drop("_amounts")
    if "event_time" not in column_types:
        return events
    return events.withColumn(
        "event_time", wire.checked_event_time(F.col("event_time"), json_col)
    )


def decode(
    messages: DataFrame,
    fields: Collection[str] = EVENT_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message into a row of lineage columns, ``keep`` columns and event ``fields``."""
    events = with_event_fields(
        with_lineage(messages), F.col("msg_value").cast("string"), fields
    )
    return events.select(
        *LINEAGE_FIELDS, *keep, *(name for name in EVENT_FIELDS if name in fields)
    )


def with_canonical_id(events: DataFrame) -> DataFrame:
    """Normalize ``event_id`` to lowercase, since UUIDs are case-insensitive."""
    return events.withColumn("event_id", F.lower("event_id"))


def decode_storable_events(
    messages: DataFrame, statuses: Sequence[str] = ()
) -> DataFrame:
    """Return decoded events that satisfy the event table constraints, optionally filtered to ``statuses``."""
    if statuses:
        return decode_storable_events(messages.where(may_have_status(*statuses))).where(
            has_status(*statuses)
        )
    return with_canonical_id(decode(messages).where(rules.passes_table_rules()))


def sales(
    messages: DataFrame, fields: Collection[str] = (), status: str = "paid"
) -> DataFrame:
    """Return decoded sale events with the required sale fields and any additional ``fields``."""
    candidates = messages.where(may_have_status(status))
    return decode(candidates, {*rules.SALE_FIELDS, *fields}).where(
        rules.is_sale(status)
    )


def first_rejected_field(reject_predicate: RejectPredicate | None) -> Column:
    """Return the name of the first free-text field matching ``reject_predicate``, or null if none does."""
    if reject_predicate is None:
        return F.lit(None).cast(TEXT)
    return F.coalesce(
        *(F.when(reject_predicate(F.col(name)), name) for name in ("status", "city"))
    )


def decode_and_validate(
    messages: DataFrame, reject_predicate: RejectPredicate | None = None
) -> DataFrame:
    """Decode all messages and add a ``storable`` flag. Only invalid rows retain their ``payload``."""
    is_storable = (
        rules.passes_table_rules() & first_rejected_field(reject_predicate).isNull()
    )
    events = decode(messages, keep=["msg_value"]).withColumn("storable", is_storable)
    return events.withColumn("payload", F.expr("IF(storable, NULL, msg_value)")).drop(
        "msg_value"
    )


def select_storable(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``decode_and_validate``, ready to write to an event table."""
    return with_canonical_id(validated_df.where("storable").drop("storable", "payload"))


def rejected(
    validated_df: DataFrame, reject_predicate: RejectPredicate | None = None
) -> DataFrame:
    """Return the invalid rows from ``decode_and_validate``, one per position, with reason and raw payload.

    Rejects are rare, so decoding them again is cheaper than reading every message's fields from a cache.
    """
    json_col = F.col("payload").cast("string")
    rejected_df = (
        validated_df.where("NOT storable").select(*POSITION_KEY, "payload").distinct()
    )
    parsed_df = with_event_fields(rejected_df, json_col).withColumn(
        "sent_keys", wire.top_level_keys(json_col)
    )
    text_error = F.struct(
        F.lit("refused_text").alias("reason"),
        first_rejected_field(reject_predicate).alias("field_name"),
    )
    error = F.coalesce(rules.first_validation_error("sent_keys"), text_error)
    return parsed_df.withColumn("fault", error).select(
        *POSITION_KEY, "fault.*", "payload"
    )


def may_have_status(*statuses: str) -> Column:
    """Build a prefilter that avoids parsing messages that cannot have any of ``statuses``."""
    json_col = F.col("msg_value").cast("string")
    return reduce(or_, (wire.may_contain(json_col, status) for status in statuses))
