"""Sales aggregates. All monetary values are decimals, so sums are exact and deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillstream.schemas import TOTAL_AMOUNT, WINDOW_AMOUNT

# Relative standard deviation of the mart's approximate order count.
ORDER_COUNT_RSD = 0.05


def approx_order_count(relative_error: float = ORDER_COUNT_RSD) -> Column:
    """Estimate the distinct order count with a fixed-size sketch, which a stream can update incrementally."""
    return F.approx_count_distinct("order_id", relative_error).alias("orders_count")


def orders_count() -> Column:
    return F.count_distinct("order_id").alias("orders_count")


def items_count() -> Column:
    return F.sum("quantity").alias("items_count")


def revenue(kind: DecimalType = WINDOW_AMOUNT) -> Column:
    return amount("line_total", kind=kind).alias("revenue")


def amount(
    value: Column | str,
    condition: Column | None = None,
    kind: DecimalType = TOTAL_AMOUNT,
) -> Column:
    """Sum a monetary column over the rows matching ``condition``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return coalesce_zero(
        F.sum(value if condition is None else F.when(condition, value))
    ).cast(kind)


def scale_amount(value: Column, numerator: Column, denominator: Column) -> Column:
    """Multiply an amount by an integer ratio and round to cents, half away from zero.

    Uses integer cents to avoid the double rounding that decimal division would introduce.
    """
    cents = (value * 100).cast("decimal(24)") * numerator
    dividend = 2 * F.abs(cents) + denominator
    divisor = 2 * denominator
    magnitude = ((dividend - dividend % divisor) / divisor / 100).cast(TOTAL_AMOUNT)
    return F.when(cents < 0, -magnitude).otherwise(magnitude)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
