"""Product reports: revenue ranking, price history and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.operators.cooccurrence import find_frequent_pairs
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    SortedGroups,
    lead_struct,
    lag_struct,
    count_before,
    sum_before,
)
from tillstream.schemas import TOTAL_AMOUNT
from tillstream.workspace import materialize


def revenue_ranking(events: DataFrame) -> DataFrame:
    """Rank products by paid revenue, breaking ties by lowest id, and add the cumulative share of revenue."""
    aggregates = [
        metrics.orders_count(),
        metrics.items_count(),
        metrics.revenue(TOTAL_AMOUNT),
    ]
    products = events.where(has_status("paid")).groupBy("product_id").agg(*aggregates)
    sorted_products = SortedGroups.whole(
        products.withColumn("descending", -F.col("revenue")),
        ["descending", "product_id"],
    )
    total_revenue = sorted_products.rows.agg(F.sum("revenue").cast("double")).scalar()
    ranked = sorted_products.scan(
        ahead=count_before(), revenue_ahead=sum_before(F.col("revenue"))
    ).rows
    return ranked.select(
        *products.columns,
        (F.col("ahead") + 1).alias("revenue_rank"),
        F.try_divide(F.expr("double(revenue_ahead + revenue)"), total_revenue).alias(
            "cumulative_share"
        ),
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, for point-in-time valuation of orders.

    A day's price is the mode of the prices paid that day, with ties going to the lowest. ``valid_to`` is
    the next day with a different price, or null for the current price.
    """
    payments = events.where(has_status("paid"))
    price_counts = payments.groupBy(
        "product_id", utc.to_utc_date("event_time").alias("day"), "unit_price"
    ).count()
    modal_price = F.min_by("unit_price", F.struct(-F.col("count"), "unit_price")).alias(
        "unit_price"
    )
    daily_prices = SortedGroups.of(
        materialize(price_counts.groupBy("product_id", "day").agg(modal_price)),
        ["product_id"],
        ["day"],
    )

    changes = daily_prices.scan(before=lag_struct("unit_price")).where(
        F.expr("NOT before.unit_price <=> unit_price")
    )
    periods = changes.scan(after=lead_struct("day")).rows
    return periods.selectExpr(
        "product_id", "unit_price", "day AS valid_from", "after.day AS valid_to"
    )


def bought_together(events: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs paid for together in at least ``min_orders`` orders. A lift of 1 indicates independence."""
    payments = events.where(has_status("paid"))
    basket_items = materialize(
        payments.selectExpr("order_id AS basket", "product_id AS item").distinct()
    ).frame
    item_counts = materialize(basket_items.groupBy("item").count())
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()

    frequent_pairs = materialize(
        find_frequent_pairs(basket_items, min_orders).toDF(
            "product_a", "product_b", "both_orders"
        )
    ).frame
    pairs = frequent_pairs
    for side in "ab":
        item = F.col(f"product_{side}").alias("item")
        pairs = lookup_join(
            pairs.select("*", item),
            item_counts,
            ["item"],
            keys_from=frequent_pairs.select(item),
        )
        pairs = pairs.withColumnRenamed("count", f"{side}_orders").drop("item")
    return pairs.withColumn(
        "lift",
        F.expr("double(both_orders)")
        * total_orders
        / F.expr("double(a_orders) * b_orders"),
    )
