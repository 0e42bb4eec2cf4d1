"""Scorecard model for the probability that a new order is cancelled.

Each feature value (order amount band, hour of day, city) adds a weight to the log-odds, based on how
its historical cancellation rate differs from the overall rate. Rare values are smoothed towards the
overall rate. The scorecard is saved as a human-readable table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import utc
from tillstream.functions.lifecycle import first_time, has_status
from tillstream.operators.joins import lookup_join
from tillstream.schemas import DOUBLE, TEXT, build_schema
from tillstream.tables import TableSpec
from tillstream.workspace import materialize, compute_stats

SCORECARD = TableSpec(
    "cancellation_scorecard",
    build_schema(
        {"trait": TEXT, "value": TEXT, "weight": DOUBLE, "overall_rate": DOUBLE}
    ),
    key=("trait", "value"),
)

_FEATURES = ("amount_band", "hour", "city")

# Smoothing prior: each feature value gets a pseudo-count of this many orders at the overall rate.
_PRIOR_ORDERS = 20


def train_scorecard(events: DataFrame, cutoff: Column) -> DataFrame:
    """Fit the scorecard on the events before ``cutoff``."""
    orders = _build_order_features(events.where(F.col("event_time") < cutoff))
    counts = (
        orders.unpivot("cancelled", list(_FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .agg(
            F.count("*").alias("orders"), F.count_if("cancelled").alias("cancellations")
        )
    )
    counts = materialize(
        counts, overall=F.expr("try_divide(sum(cancellations), sum(orders))")
    )
    base_rate = counts.figures["overall"] or 0.0

    rate = (F.col("cancellations") + _PRIOR_ORDERS * base_rate) / (
        F.col("orders") + _PRIOR_ORDERS
    )
    weight = (
        F.log(rate / (1 - rate) * ((1 - base_rate) / base_rate))
        if 0 < base_rate < 1
        else F.lit(0.0)
    )
    return counts.frame.select(
        "trait", "value", weight.alias("weight"), F.lit(base_rate).alias("overall_rate")
    )


def score_new_orders(
    events: DataFrame, cutoff: Column, scorecard: DataFrame
) -> DataFrame:
    """Return the cancellation ``risk`` and actual outcome of each order created at or after ``cutoff``."""
    scorecard_stats = compute_stats(scorecard, overall=F.max("overall_rate"))
    base_rate = scorecard_stats.figures["overall"] or 0.0

    orders = (
        _build_order_features(events)
        .where(F.col("created_at") >= cutoff)
        .withColumn("score", F.lit(0.0))
    )
    for feature in _FEATURES:
        weights = scorecard.where(F.col("trait") == feature).select(
            F.col("value").alias(feature), "weight"
        )
        orders = lookup_join(
            orders, replace(scorecard_stats, frame=weights), [feature], "left"
        )
        orders = orders.withColumn("score", F.expr("score + coalesce(weight, 0)")).drop(
            "weight"
        )
    scaled = base_rate * F.exp("score")
    return orders.select(
        "order_id",
        "created_at",
        "cancelled",
        (scaled / (scaled + (1 - base_rate))).alias("risk"),
    )


def _build_order_features(events: DataFrame) -> DataFrame:
    """Return one row per created order, with features derived only from its ``created`` events."""
    orders = (
        events.where(has_status("created", "cancelled"))
        .groupBy("order_id")
        .agg(
            first_time("created").alias("created_at"),
            F.bool_or(has_status("cancelled")).alias("cancelled"),
            F.expr("sum(IF(status = 'created', line_total, 0)) AS amount"),
            F.expr("max(IF(status = 'created', lower(trim(city)), NULL)) AS city"),
        )
        .where("created_at IS NOT NULL")
    )
    return orders.withColumns(
        {
            "amount_band": F.expr("string(floor(2 * log1p(amount)))"),
            "hour": utc.hour_of_day("created_at").cast("string"),
            "city": F.coalesce("city", F.lit("")),
        }
    )
