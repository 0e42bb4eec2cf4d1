"""Reconcile and merge the raw table and the event log without violating either unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.conflicts import resolve_insert_conflicts
from tillstream.operators.joins import prefilter_by_keys
from tillstream.schemas import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    TIMESTAMP,
    POSITION_KEY,
    POSITION_COLUMNS,
    TEXT,
    build_schema,
)
from tillstream.tables import Table, TableSpec
from tillstream.workspace import materialize

_SOURCED_EVENT_SCHEMA = build_schema(
    {**EVENT_COLUMNS, **POSITION_COLUMNS, "origin": TEXT, "stored_at": TIMESTAMP},
    nullable=("city",),
)

MERGED_EVENTS = TableSpec(
    "merged_order_events",
    _SOURCED_EVENT_SCHEMA,
    key=("event_id",),
    also_unique=POSITION_KEY,
)
SKIPPED_EVENTS = TableSpec(
    "skipped_order_events", _SOURCED_EVENT_SCHEMA, key=("event_id", "origin")
)


def repair_event_log(raw_df: DataFrame, log_table: Table) -> DataFrame:
    """Append raw events that are missing from the event log. Reruns are idempotent.

    Returns each missing event with its ``outcome``: ``inserted``, or ``position_taken`` together with
    the ``blocking_event_id`` of the log row already at that position.
    """
    log_df = log_table.read()
    missing = materialize(
        raw_df.select(*EVENT_FIELDS, *POSITION_KEY).join(
            log_df.select("event_id"), "event_id", "left_anti"
        )
    )
    existing_df = prefilter_by_keys(
        log_df.selectExpr(*POSITION_KEY, "event_id AS blocking_event_id"),
        missing,
        POSITION_KEY,
    )
    outcome = F.expr(
        "IF(blocking_event_id IS NULL, 'inserted', 'position_taken') AS outcome"
    )
    outcomes_df = missing.frame.join(existing_df, list(POSITION_KEY), "left")
    outcomes_df = materialize(
        outcomes_df.select(*EVENT_FIELDS, *POSITION_KEY, outcome, "blocking_event_id")
    ).frame

    log_table.append(
        outcomes_df.where("outcome = 'inserted'").withColumn(
            "kafka_timestamp", F.lit(None)
        )
    )
    log_table.check_unique_keys()
    return outcomes_df


def merge_event_tables(
    raw_df: DataFrame, log_df: DataFrame, merged_table: Table, skipped_table: Table
) -> tuple[int, int]:
    """Overwrite ``merged_table`` as if both inputs' rows were inserted in load time order, skipping conflicts.

    Ties are broken by source (raw first), then by ascending event id. Skipped rows go to ``skipped_table``.
    Returns the merged and skipped row counts.
    """
    common_cols = [*EVENT_FIELDS, *POSITION_KEY]
    combined_df = raw_df.selectExpr(
        *common_cols, "'raw' AS origin", "received_at AS stored_at", "0 AS turn"
    ).union(log_df.selectExpr(*common_cols, "'log'", "loaded_at", "1"))
    # Skip verification: positions are unique within each input, and the merged table is checked below.
    resolved_df = resolve_insert_conflicts(
        combined_df,
        (["event_id"], POSITION_KEY),
        order=["stored_at", "turn", "event_id"],
        verify=False,
    )
    row_counts = merged_table.replace(resolved_df.where("kept")), skipped_table.replace(
        resolved_df.where("NOT kept")
    )
    merged_table.check_unique_keys()
    return row_counts
