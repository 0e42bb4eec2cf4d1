"""One-day forecast of paid orders per city and hour.

The forecast is the product of the city's daily mean, the hourly share and a weekday factor. Most cities
have too few orders to estimate hourly seasonality, so their profile is blended with the shop-wide one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, build_schema
from tillstream.tables import TableSpec
from tillstream.workspace import materialize

CITY_FORECASTS = TableSpec(
    "city_orders_forecast",
    build_schema(
        {"city": TEXT, "hour_start": TIMESTAMP, "actual": LONG, "forecast": DOUBLE},
        nullable=("city",),
    ),
    key=("city", "hour_start"),
)

# Smoothing prior: at this many orders, the city and shop-wide hourly profiles have equal weight.
_SEASONALITY_PRIOR_ORDERS = 500

_HOURS = range(24)


def forecast_last_full_day(events: DataFrame, training_days: int = 28) -> DataFrame:
    """Return forecasts and actuals for the day before the table's last load, training on the preceding days."""
    day = (
        events.agg(utc.period_index(F.max("received_at"), utc.DAY)).first()[0] or 0
    ) - 1
    counts = materialize(
        _hourly_orders(events, day, training_days), **_ShopSeasonality.aggregates()
    )
    seasonality = _ShopSeasonality(**counts.figures)

    shop_share = F.lit(seasonality.hour_shares)[F.col("hour")]
    share = (F.col("trained") + _SEASONALITY_PRIOR_ORDERS * shop_share) / (
        F.col("city_orders") + _SEASONALITY_PRIOR_ORDERS
    )
    return _build_city_hour_grid(counts.frame).select(
        "city",
        utc.period_start(day * len(_HOURS) + F.col("hour"), utc.HOUR).alias(
            "hour_start"
        ),
        "actual",
        (
            F.col("city_orders") / seasonality.days * share * seasonality.weekday_factor
        ).alias("forecast"),
    )


@dataclass(frozen=True)
class _ShopSeasonality:
    """Shop-wide order counts over the training ``days``, by hour and for the forecast day's weekday."""

    days: int
    by_hour: list[int]
    on_same_weekday: int

    @staticmethod
    def aggregates() -> dict[str, Column]:
        def sum_orders_where(condition: str) -> Column:
            return F.expr(f"coalesce(sum(IF({condition}, trained, 0)), 0)")

        return {
            "days": F.greatest(F.max("days_back"), F.lit(1)),
            "by_hour": F.array(
                *(sum_orders_where(f"hour = {hour}") for hour in _HOURS)
            ),
            "on_same_weekday": sum_orders_where("days_back % 7 = 0"),
        }

    @property
    def hour_shares(self) -> list[float]:
        return [orders / max(sum(self.by_hour), 1) for orders in self.by_hour]

    @property
    def weekday_factor(self) -> float:
        """Day-of-week multiplier, shrunk halfway towards 1 because each weekday has few observations."""
        weeks = self.days // 7
        if not weeks:
            return 1.0
        observed_factor = (self.on_same_weekday / weeks) / (
            sum(self.by_hour) / self.days
        )
        return (1 + observed_factor) / 2


def _hourly_orders(events: DataFrame, day: int, training_days: int) -> DataFrame:
    """Count paid orders per city, day and hour, as ``actual`` on the forecast ``day`` and ``trained`` before it."""
    start, end = (
        utc.period_start(F.lit(day_index), utc.DAY)
        for day_index in (day - training_days, day + 1)
    )
    paid = events.where(
        has_status("paid")
        & (F.col("event_time") >= start)
        & (F.col("event_time") < end)
    )
    days_back = (day - utc.period_index("event_time", utc.DAY)).alias("days_back")
    counts = paid.groupBy(
        "city", days_back, utc.hour_of_day("event_time").alias("hour")
    ).agg(metrics.orders_count())
    return counts.selectExpr(
        "city",
        "days_back",
        "hour",
        "IF(days_back > 0, orders_count, 0) AS trained",
        "IF(days_back = 0, orders_count, 0) AS actual",
    )


def _build_city_hour_grid(counts: DataFrame) -> DataFrame:
    """Sum counts into a zero-filled city/hour grid with ``city_orders`` totals, for cities with training orders."""
    city_hours = (
        counts.select("city")
        .distinct()
        .withColumn("hour", F.explode(F.lit(list(_HOURS))))
    )
    return (
        counts.unionByName(city_hours, allowMissingColumns=True)
        .groupBy("city", "hour")
        .agg(
            *(
                metrics.coalesce_zero(F.sum(name)).alias(name)
                for name in ("trained", "actual")
            )
        )
        .withColumn("city_orders", F.sum("trained").over(Window.partitionBy("city")))
        .where("city_orders > 0")
    )
