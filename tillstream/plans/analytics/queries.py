"""Business reports that run against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.reports import customers, orders, products, sales, sketches
from tillstream.sources.snapshot import Snapshot


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact paid orders, items and revenue by day and city, with subtotals and a grand total.

    ``grain`` is ``day_city``, ``day``, ``city`` or ``total``. Items and revenue are additive within a
    grain, but an order that spans days or cities is counted in each.
    """
    return sales.sales_rollup(Snapshot(spark, data_dir).log)


def minute_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled revenue per minute, with rolling, day-to-date and prior-week metrics.

    Every day with a sale includes all 1,440 minutes, so charts show minutes without sales as zero. The
    rolling sum covers 15 minutes and does not reset at midnight.
    """
    return sales.minute_trend(Snapshot(spark, data_dir).log)


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of cancellations, which the mart does not subtract.

    One row per payment date. A payment is reversed, at most once, if the same product in the same order is
    cancelled at or after the payment time.
    """
    return sales.net_revenue_daily(Snapshot(spark, data_dir).log)


def hourly_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour's paid order count as high, low or normal for its time of day.

    Empty hours are included to detect outages as well as spikes. An hour is anomalous if it is more than
    three standard deviations from the mean for the same hour over the previous 14 days.
    """
    return sales.hourly_anomalies(Snapshot(spark, data_dir).log)


def distinct_counts_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paid orders and customers per hour, day and overall from stored hourly sketches.

    Distinct counts are not additive, but sketches are mergeable. Daily and overall counts therefore need no
    second pass over the events, and a customer who pays in several hours is counted once.
    """
    snapshot = Snapshot(spark, data_dir)
    sketch_table = snapshot.new_table(sketches.HOURLY_SKETCHES)
    sketch_table.upsert(sketches.hourly_sketches(snapshot.log))
    return sketches.distinct_counts_rollup(sketch_table.read())


def line_total_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each day's paid line totals.

    Three rows per day, to distinguish higher volume from larger sales. Each estimate is an observed line
    total, with a rank error of at most 0.05% of the day's line count.
    """
    return sketches.line_total_quantiles(Snapshot(spark, data_dir).log)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history to a table and read it back.

    One row per consecutive run of a status, with its validity period, to support point-in-time queries.
    The current status has a null ``valid_to``.
    """
    snapshot = Snapshot(spark, data_dir)
    history_table = snapshot.new_table(orders.STATUS_HISTORY)
    history_table.replace(orders.status_history(snapshot.raw))
    return history_table.read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and time order status transitions, revealing skipped and reversed steps.

    One row per pair of distinct consecutive statuses, with the median time between them in
    seconds.
    """
    return orders.status_transitions(Snapshot(spark, data_dir).raw)


def open_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly backlog of orders awaiting payment, shipping and delivery.

    One row per queue and hour in which an order entered or left it, for staffing plans.
    """
    return orders.open_orders_by_hour(Snapshot(spark, data_dir).raw)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each day's new orders through payment, shipping, delivery and cancellation.

    One row per creation date, showing where orders drop off. A step counts only if it is no earlier
    than the previous step; a cancellation always counts.
    """
    return orders.funnel(Snapshot(spark, data_dir).raw)


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long orders take to be paid, shipped and delivered in each city.

    One row per city and leg, with the exact median and 90th percentile in seconds, to find slow regions. A
    leg is the interval between the first occurrences of two statuses in an order.
    """
    return orders.fulfilment_times(Snapshot(spark, data_dir).raw)


def stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid orders that are still open and have had no events for over a day.

    One row per order for customer service to follow up, showing whether it awaits shipping or delivery. The
    table's latest load time is used as the current time.
    """
    return orders.stalled_orders(Snapshot(spark, data_dir).raw)


def unbalanced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose paid amount differs from the ordered amount.

    Covers created and paid orders that were not cancelled. One row per order, labelled ``overpaid`` or
    ``underpaid``, for accounting to follow up.
    """
    return orders.unbalanced_orders(Snapshot(spark, data_dir).raw)


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments recorded under different event ids.

    One row per payment that matches another's order, customer, product, quantity, total and city within two
    minutes. The unique keys cannot catch these, and they may require a refund.
    """
    return orders.double_payments(Snapshot(spark, data_dir).raw)


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by paid revenue, with cumulative revenue share.

    Shows how concentrated revenue is in the top products. Ranks have no gaps, and ties are broken by
    lowest product id.
    """
    return products.revenue_ranking(Snapshot(spark, data_dir).log)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history, with the date range of each price.

    One row per product and period. The daily price is the mode of the prices paid, so a single outlier
    among several payments does not start a new period.
    """
    return products.price_history(Snapshot(spark, data_dir).log)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift.

    One row per pair, for bundles and cross-selling. Orders of all sizes are included. A lift of 1 means
    the pair occurs as often as expected by chance.
    """
    return products.bought_together(Snapshot(spark, data_dir).log)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new paying customers.

    One row per first-payment week and number of weeks since, with the retention rate and amount
    spent. Weeks start on Monday.
    """
    return customers.weekly_cohorts(Snapshot(spark, data_dir).log)


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that share orders, which suggests duplicate or shared accounts.

    One row per customer. Each group is a connected component of customers linked by orders, and is
    identified by its lowest customer id.
    """
    return customers.linked_customers(Snapshot(spark, data_dir).raw)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's week-over-week revenue change by volume, price, new and lapsed products.

    One row per day with sales. Prior-week revenue, plus the volume and price effects and new revenue,
    minus lapsed revenue, equals the day's revenue to the cent.
    """
    return sales.revenue_change(Snapshot(spark, data_dir).log)
