"""Exact sales metrics computed from a table of stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.operators.joins import lookup_join
from tillstream.operators.padding import pad_with_null_rows
from tillstream.schemas import SALES_METRICS, TOTAL_AMOUNT
from tillstream.workspace import materialize

_MINUTES_PER_DAY = 24 * 60


def sales_rollup(events: DataFrame) -> DataFrame:
    """Aggregate paid orders, items and revenue by day and city, by day, by city and in total."""
    paid = events.where(has_status("paid")).withColumn(
        "sale_date", utc.to_utc_date("event_time")
    )
    grain = F.element_at(
        F.lit(["day_city", "day", "city", "total"]), (F.grouping_id() + 1).cast("int")
    )
    agg_exprs = [
        metrics.orders_count(),
        metrics.items_count(),
        metrics.revenue(TOTAL_AMOUNT),
    ]
    cube = paid.cube("sale_date", "city").agg(grain.alias("grain"), *agg_exprs)

    # A cube over empty input has no grand total row, so pad the result with one.
    return (
        pad_with_null_rows(cube, "grain", ["total"])
        .groupBy("grain", "sale_date", "city")
        .agg(
            *(metrics.coalesce_zero(F.max(name)).alias(name) for name in SALES_METRICS)
        )
    )


def minute_trend(events: DataFrame, trailing_minutes: int = 15) -> DataFrame:
    """Compute per-minute, trailing, day-to-date and prior-week revenue for each day with a sale.

    Minutes are keyed by ``day`` and ``slot`` (minute of day). Each day holds all the slots it needs, about
    1,440 rows, so days are processed in parallel and no window partition spans the whole series.
    """
    day = utc.period_index("event_time", utc.DAY)
    slot = utc.period_index("event_time", utc.MINUTE) - day * _MINUTES_PER_DAY
    paid = events.where(has_status("paid"))
    minutes = materialize(
        paid.groupBy(day.alias("day"), slot.alias("slot")).agg(
            metrics.revenue(TOTAL_AMOUNT)
        )
    ).frame

    day_window = Window.partitionBy("day").orderBy("slot")
    trailing_revenue = F.sum("revenue").over(
        day_window.rangeBetween(1 - trailing_minutes, 0)
    )
    cumulative_revenue = F.sum(F.expr("IF(slot >= 0, revenue, 0)")).over(day_window)
    series = _build_minute_spine(minutes, trailing_minutes).select(
        utc.period_start(
            F.col("day") * _MINUTES_PER_DAY + F.col("slot"), utc.MINUTE
        ).alias("window_start"),
        "revenue",
        trailing_revenue.cast(TOTAL_AMOUNT).alias("trailing_revenue"),
        cumulative_revenue.cast(TOTAL_AMOUNT).alias("day_revenue"),
        "week_before_revenue",
        "shown",
    )
    return series.where("shown").drop("shown")


def _build_minute_spine(minutes: DataFrame, trailing_minutes: int) -> DataFrame:
    """Build a ``shown`` row for every minute of each day with a sale, plus prior-day lookback at negative slots."""
    spine = (
        minutes.select("day")
        .distinct()
        .selectExpr("day", f"explode(sequence(0L, {_MINUTES_PER_DAY - 1})) AS slot")
    )
    # Emit each minute for its own day, the next day's trailing window and the week-over-week comparison.
    stacked = minutes.selectExpr(f"""stack(3, day, slot, revenue, NULL,
                     day + 1, slot - {_MINUTES_PER_DAY}, revenue, NULL,
                     day + 7, slot, NULL, revenue) AS (day, slot, own, week_before)""")
    return (
        stacked.where(F.col("slot") > -trailing_minutes)
        .unionByName(spine.withColumn("shown", F.lit(True)), allowMissingColumns=True)
        .groupBy("day", "slot")
        .agg(
            metrics.amount("own").alias("revenue"),
            metrics.amount("week_before").alias("week_before_revenue"),
            F.bool_or("shown").alias("shown"),
        )
    )


def net_revenue_daily(events: DataFrame) -> DataFrame:
    """Compute daily revenue net of payments whose order line was cancelled at or after the payment time."""
    line_key = ["order_id", "product_id"]
    cancelled = (
        events.where(has_status("cancelled"))
        .groupBy(*line_key)
        .agg(F.max("event_time").alias("cancelled_at"))
    )
    paid = events.where(has_status("paid"))
    payments = lookup_join(
        paid, materialize(cancelled), line_key, "left", keys_from=paid
    )
    is_reversed = F.expr("coalesce(cancelled_at >= event_time, false)")
    return payments.groupBy(utc.to_utc_date("event_time").alias("sale_date")).agg(
        metrics.amount("line_total").alias("gross_revenue"),
        F.count_if(is_reversed).alias("reversed_lines"),
        metrics.amount("line_total", is_reversed).alias("reversed_revenue"),
        metrics.amount("line_total", ~is_reversed).alias("net_revenue"),
    )


def hourly_anomalies(
    log: DataFrame, baseline_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Compare each hour's paid order count with the same hour on preceding days, including empty hours.

    An hour is scored only if its entire baseline falls between the log's first and last load times.
    """
    hours = _get_fully_loaded_hours(log)
    counts = _count_orders_per_hour(log, hours)

    baseline = (
        Window.partitionBy(F.pmod("hour", F.lit(24)))
        .orderBy("hour")
        .rowsBetween(-baseline_days, -1)
    )
    count = F.col("orders_count").cast("decimal(14,0)")
    sums = counts.withColumns(
        {
            "total": F.sum(count).over(baseline),
            "squares": F.sum(count * count).over(baseline),
        }
    )
    # Scale the deviation by baseline_days and the variance by its square so the check uses only integer arithmetic.
    deviation = baseline_days * count - F.col("total")
    variance = baseline_days * F.col("squares") - F.col("total") * F.col("total")
    is_normal = deviation * deviation <= z_threshold**2 * variance
    return sums.where(F.col("hour") >= hours.start + 24 * baseline_days).select(
        utc.period_start(F.col("hour"), utc.HOUR).alias("hour_start"),
        "orders_count",
        (F.col("total").cast("double") / baseline_days).alias("expected"),
        (F.sqrt(variance) / baseline_days).alias("spread"),
        F.when(is_normal, "normal")
        .when(deviation > 0, "high")
        .otherwise("low")
        .alias("verdict"),
    )


def _get_fully_loaded_hours(log: DataFrame) -> range:
    """Return the epoch hours that fall entirely between the log's first and last load times."""
    first_load, last_load = log.agg(
        F.unix_micros(F.min("loaded_at")), F.unix_micros(F.max("loaded_at"))
    ).first()
    if first_load is None:
        return range(0)
    micros_per_hour = utc.to_micros(utc.HOUR)
    return range(
        (first_load + micros_per_hour - 1) // micros_per_hour,
        last_load // micros_per_hour,
    )


def _count_orders_per_hour(log: DataFrame, hours: range) -> DataFrame:
    hour = utc.period_index("event_time", utc.HOUR).alias("hour")
    counts = log.where(has_status("paid")).groupBy(hour).agg(metrics.orders_count())
    spine = log.sparkSession.range(hours.start, hours.stop).selectExpr(
        "id AS hour", "0L AS orders_count"
    )
    zero_filled = spine.union(
        counts.where(F.col("hour").between(hours.start, hours.stop - 1))
    )
    return zero_filled.groupBy("hour").agg(F.sum("orders_count").alias("orders_count"))


def revenue_change(events: DataFrame) -> DataFrame:
    """Decompose each day's week-over-week change in paid revenue into volume, price, new and lapsed components.

    A product sold on both days has a volume effect (its quantity change at the earlier average price) and a
    price effect (the remainder). A product sold on only one of the days counts as new or lapsed revenue.
    """
    paid = events.where(has_status("paid")).groupBy(
        utc.to_utc_date("event_time").alias("sale_date"), "product_id"
    )
    daily = paid.agg(
        F.struct(
            F.sum("quantity").alias("quantity"), metrics.revenue(TOTAL_AMOUNT)
        ).alias("sold")
    )
    exploded = daily.selectExpr("*", "explode(array(0, 7)) AS shift")
    week_over_week = exploded.groupBy(
        F.date_add("sale_date", "shift").alias("sale_date"), "product_id"
    ).agg(
        F.expr("max(IF(shift = 0, sold, NULL)) AS now"),
        F.expr("max(IF(shift = 0, NULL, sold)) AS before"),
    )
    current = F.col("now.revenue")
    previous = F.col("before.revenue")
    volume_effect = metrics.scale_amount(
        previous, F.expr("now.quantity - before.quantity"), F.col("before.quantity")
    )
    per_day = week_over_week.groupBy("sale_date").agg(
        metrics.amount(current).alias("revenue"),
        metrics.amount(previous).alias("week_before_revenue"),
        metrics.amount(volume_effect).alias("volume_effect"),
        metrics.amount(current - previous - volume_effect).alias("price_effect"),
        metrics.amount(current, previous.isNull()).alias("new_revenue"),
        metrics.amount(previous, current.isNull()).alias("lapsed_revenue"),
        F.count(current).alias("products"),
    )
    return per_day.where("products > 0").drop("products")
