"""Delivery time prediction for shipped orders.

The model is the median delivery time per city, shrunk towards the overall median for cities with few
deliveries. Unlike the mean, the median is robust to outliers caused by incorrect event timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import utc
from tillstream.functions.lifecycle import has_status
from tillstream.operators.joins import lookup_join
from tillstream.operators.quantiles import exact_percentiles
from tillstream.schemas import DOUBLE, TEXT, build_schema
from tillstream.tables import TableSpec
from tillstream.workspace import materialize, compute_stats

# The row with a null city holds the overall median, used as the fallback for unseen cities.
DELIVERY_MODEL = TableSpec(
    "delivery_time_model",
    build_schema({"city": TEXT, "seconds": DOUBLE}, nullable=("city",)),
    key=("city",),
)

# Smoothing prior: at this many deliveries, the city median and overall median have equal weight.
_PRIOR_DELIVERIES = 0.5


def build_shipments(events: DataFrame) -> DataFrame:
    """Return each shipped order with its earliest city at or before shipping and its delivery time, if any."""
    shipped = (
        events.where(has_status("shipped"))
        .groupBy("order_id")
        .agg(F.min("event_time").alias("shipped_at"))
    )
    timeline = lookup_join(events, materialize(shipped), ["order_id"], keys_from=events)
    timeline = timeline.withColumn("city", F.lower(F.trim("city")))
    orders = timeline.groupBy("order_id", "shipped_at").agg(
        F.expr(
            "min(IF(event_time <= shipped_at AND city != '', struct(event_time, city), NULL)).city AS city"
        ),
        F.expr(
            "min(IF(status = 'delivered' AND event_time >= shipped_at, event_time, NULL)) AS delivered_at"
        ),
    )
    seconds = utc.whole_periods_between("shipped_at", "delivered_at", utc.SECOND)
    return materialize(orders.withColumn("actual_seconds", seconds)).frame


def train_delivery_model(shipments: DataFrame, cutoff: Column) -> DataFrame:
    """Fit the model on the orders from ``build_shipments`` that were delivered before ``cutoff``."""
    delivered = shipments.where(F.col("delivered_at") < cutoff)
    durations = delivered.selectExpr(
        "explode(array_distinct(array(city, NULL))) AS city", "actual_seconds"
    )
    medians = exact_percentiles(durations, ["city"], "actual_seconds", {"median": 50})
    medians = materialize(
        medians, overall=F.expr("max(IF(city IS NULL, median, NULL))")
    )

    city_weight = F.col("row_count") / (F.col("row_count") + _PRIOR_DELIVERIES)
    blended = city_weight * F.log1p("median") + (1 - city_weight) * F.log1p(
        F.lit(medians.figures["overall"] or 0)
    )
    return medians.frame.select("city", F.expm1(blended).alias("seconds"))


def predict_deliveries(
    shipments: DataFrame, cutoff: Column, model: DataFrame
) -> DataFrame:
    """Return ``predicted_seconds`` for orders shipped at or after ``cutoff``; null only if the model is empty."""
    model_stats = compute_stats(
        model, overall=F.expr("max(IF(city IS NULL, seconds, NULL))")
    )
    recent = lookup_join(
        shipments.where(F.col("shipped_at") >= cutoff), model_stats, ["city"], "left"
    )
    predicted = F.coalesce("seconds", F.lit(model_stats.figures["overall"]))
    return recent.select(
        "order_id", "shipped_at", "actual_seconds", predicted.alias("predicted_seconds")
    )
