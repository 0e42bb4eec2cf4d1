"""Backfill the sales mart from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.lifecycle import has_status
from tillstream.operators.windows import aggregate_sales_exact
from tillstream.schemas import SALES_METRICS, WINDOW_KEY
from tillstream.tables import Table
from tillstream.workspace import materialize


def backfill_minute_sales(log_df: DataFrame, mart: Table) -> DataFrame:
    """Recompute exact per-minute sales, including late arrivals, and upsert missing or incorrect windows.

    Returns the full updated mart with each window's ``merge_action``: ``inserted``, ``replaced``,
    ``unchanged``, or ``kept`` if the log has no sales for that window. Only the first two get a new load timestamp.
    """
    metrics_struct = F.struct(*SALES_METRICS)
    existing_df = mart.read().select(*WINDOW_KEY, metrics_struct.alias("stored"))
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored") != metrics_struct, "replaced")
        .otherwise("unchanged")
    )
    compared = aggregate_sales_exact(log_df.where(has_status("paid"))).join(
        existing_df, list(WINDOW_KEY), "left"
    )
    compared = materialize(
        compared.select(*WINDOW_KEY, *SALES_METRICS, action.alias("merge_action"))
    )

    mart.upsert(compared.frame.where("merge_action != 'unchanged'"))
    actions_df = compared.for_join(*WINDOW_KEY, "merge_action")
    return (
        mart.read()
        .join(actions_df, list(WINDOW_KEY), "left")
        .fillna({"merge_action": "kept"})
    )
