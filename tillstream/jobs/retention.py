"""Limit the raw table's size by moving finished orders to a cold table after a retention period."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join
from tillstream.schemas import LONG, POSITION_KEY, build_schema
from tillstream.tables import REMOVED, Partitioning, Table
from tillstream.tables.specs import RAW_EVENTS
from tillstream.workspace import materialize

DEFAULT_RETENTION = timedelta(days=14)

# Rows keep their ``id`` and ``received_at``, and get a sequential ``cold_id`` in the order they were moved.
COLD_EVENTS = replace(
    RAW_EVENTS,
    name="cold_order_events",
    schema=StructType([*RAW_EVENTS.schema, *build_schema({"cold_id": LONG})]),
    serial="cold_id",
    load_time=None,
    partitioning=Partitioning.by_serial("cold_id"),
)


def find_expired_rows(
    raw_df: DataFrame, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Return all rows of delivered or cancelled orders with no events received within ``retention`` of the table's latest row."""
    cutoff = utc.add_duration(raw_df.agg(F.max("received_at")).scalar(), -retention)
    orders_df = raw_df.groupBy("order_id").agg(
        F.bool_or(has_status("delivered", "cancelled")).alias("finished"),
        F.max("received_at").alias("last_received"),
    )
    expired_ids = materialize(
        orders_df.where(F.col("finished") & (F.col("last_received") < cutoff)).select(
            "order_id"
        )
    )
    return lookup_join(raw_df, expired_ids, ["order_id"], "left_semi", keys_from=raw_df)


def move_expired_orders(
    raw_table: Table, cold_table: Table, retention: timedelta = DEFAULT_RETENTION
) -> int:
    """Move all rows of expired orders to ``cold_table`` and return the number deleted from ``raw_table``.

    Rows are deleted only after being read back from ``cold_table``, so a failed run loses no data and the
    next run completes the move. Pass the cold table to raw landing as well to prevent re-ingesting these events.
    """
    expired = materialize(find_expired_rows(raw_table.read(), retention))
    cold_table.create().insert_new(expired.frame)
    raw_df = raw_table.read()
    cold_ids_df = cold_table.read().select("event_id")
    if not expired.frame.join(cold_ids_df, "event_id", "left_anti").isEmpty():
        raise ValueError(
            f"{cold_table.spec.name} holds other events at some expired rows' positions, so nothing was removed"
        )

    to_delete = materialize(raw_df.join(cold_ids_df, "event_id", "left_semi"))
    initial_count = raw_df.count()
    raw_table.upsert(to_delete.frame.withColumn(REMOVED, F.lit(True)))
    if (
        raw_table.read().count() + to_delete.rows < initial_count
        or not raw_table.read().join(cold_ids_df, "event_id").isEmpty()
    ):
        raise ValueError(
            f"Some rows are in neither or both of {raw_table.spec.name} and {cold_table.spec.name}"
        )
    return to_delete.rows


def retention_summary(
    raw_df: DataFrame, cold_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Summarize retained rows, moved rows and the topic positions that resend a moved event, by received date."""
    send_counts_df = (
        decoding.decode_storable_events(messages_df)
        .select("event_id", *POSITION_KEY)
        .distinct()
        .groupBy("event_id")
        .count()
    )
    moved_df = cold_df.join(send_counts_df, "event_id", "left").selectExpr(
        "received_at", "order_id", "line_total", "count AS resends"
    )
    combined_df = moved_df.unionByName(
        raw_df.select("received_at"), allowMissingColumns=True
    )
    return combined_df.groupBy(
        utc.to_utc_date("received_at").alias("received_date")
    ).agg(
        F.count_if(F.isnull("order_id")).alias("rows_kept"),
        F.count("order_id").alias("rows_moved"),
        F.count_distinct("order_id").alias("orders_moved"),
        metrics.amount("line_total").alias("amount_moved"),
        metrics.coalesce_zero(F.sum("resends")).alias("resends_blocked"),
    )
