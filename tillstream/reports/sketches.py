"""Approximate sales metrics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.schemas import BYTES, TIMESTAMP, LONG, build_schema
from tillstream.tables import TableSpec

HOURLY_SKETCHES = TableSpec(
    "hourly_sales_sketches",
    build_schema(
        {
            "hour_start": TIMESTAMP,
            "paid_lines": LONG,
            "orders": BYTES,
            "customers": BYTES,
        }
    ),
    key=("hour_start",),
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def hourly_sketches(events: DataFrame) -> DataFrame:
    """Build hourly HyperLogLog sketches of paid orders and their customers. Unlike counts, sketches are mergeable."""
    hour = utc.floor_to_period("event_time", utc.HOUR).alias("hour_start")
    return (
        events.where(has_status("paid"))
        .groupBy(hour)
        .agg(
            F.count("*").alias("paid_lines"),
            F.hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def distinct_counts_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per hour, per day and overall, using only the hourly sketches."""
    agg_exprs = [
        metrics.coalesce_zero(F.sum("paid_lines")).alias("paid_lines"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
            for name in ("orders", "customers")
        ),
    ]
    rollups = {
        "hour": sketches.groupBy(F.col("hour_start").alias("period_start")).agg(
            *agg_exprs
        ),
        "day": sketches.groupBy(utc.floor_to_period("hour_start", utc.DAY)).agg(
            *agg_exprs
        ),
        "total": sketches.agg(F.lit(None).cast(TIMESTAMP), *agg_exprs),
    }
    return reduce(
        DataFrame.union,
        (df.select(F.lit(grain).alias("grain"), "*") for grain, df in rollups.items()),
    )


def line_total_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each day's paid line totals. Estimates are observed values, never interpolated."""
    estimates = F.percentile_approx(
        "line_total", [percent / 100 for percent in percentiles], _PERCENTILE_ACCURACY
    )
    per_day = (
        events.where(has_status("paid"))
        .groupBy(utc.to_utc_date("event_time").alias("sale_date"))
        .agg(
            F.count("*").alias("paid_lines"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
    )
    exploded = per_day.select("*", F.explode("found").alias("percentile", "estimate"))
    return exploded.select("sale_date", "percentile", "paid_lines", "estimate")


def orders_estimate_errors(
    events: DataFrame, relative_errors: Sequence[float] = (0.1, 0.05, 0.025)
) -> DataFrame:
    """Measure the error in the mart's approximate order count, across all minutes, at each sketch precision.

    Halving the sketch's ``relative_error`` quadruples the state size of every open one-minute window.
    """
    minute = utc.period_index("event_time", utc.MINUTE).alias("minute")
    orders = events.where(has_status("paid")).select(minute, "order_id").distinct()
    estimates = [
        F.struct(F.lit(rsd).alias("relative_error"), metrics.approx_order_count(rsd))
        for rsd in relative_errors
    ]
    counts = orders.groupBy("minute").agg(
        F.count("order_id").alias("exact"), F.array(*estimates).alias("estimates")
    )

    abs_error = F.abs(F.col("orders_count") - F.col("exact"))
    return (
        counts.select("exact", F.inline("estimates"))
        .groupBy("relative_error")
        .agg(
            F.count("*").alias("minutes"),
            F.sum("exact").alias("exact_orders"),
            F.count_if(abs_error > 0).alias("minutes_off"),
            F.sum(abs_error).alias("orders_off"),
            F.max(abs_error).alias("most_off"),
        )
    )
