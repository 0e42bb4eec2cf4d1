"""Customer reports: cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.operators.components import find_connected_components
from tillstream.operators.joins import lookup_join
from tillstream.schemas import TOTAL_AMOUNT
from tillstream.workspace import materialize


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Return weekly retention and revenue for customer cohorts defined by the week of first payment.

    Payments are pre-aggregated to one row per customer and week, so each window partition holds one row per week.
    """
    payments = events.where(has_status("paid"))
    customer_weeks = payments.groupBy(
        "customer_id", utc.start_of_week("event_time").alias("week")
    ).agg(metrics.revenue(TOTAL_AMOUNT))
    cohorts = (
        customer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            metrics.amount("revenue").alias("revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("active_customers") / cohort_size)


def linked_customers(events: DataFrame) -> DataFrame:
    """Group customers into connected components linked by shared orders.

    Each customer on an order gets an edge to its lowest customer id, which avoids generating all pairs.
    """
    order_customers = events.select("order_id", "customer_id")
    shared_orders = order_customers.groupBy("order_id").agg(
        F.min("customer_id").alias("least"), F.max("customer_id").alias("most")
    )
    shared_orders = materialize(shared_orders.where("least < most").drop("most"))
    roots = find_connected_components(
        lookup_join(
            order_customers, shared_orders, ["order_id"], keys_from=order_customers
        ).select("customer_id", "least")
    )

    customers = (
        order_customers.select("customer_id")
        .distinct()
        .join(roots.toDF("customer_id", "root"), "customer_id", "left")
    )
    customer_groups = customers.selectExpr(
        "customer_id", "coalesce(root, customer_id) AS group_id"
    )
    member_counts = materialize(roots.groupBy(F.col("root").alias("group_id")).count())
    with_counts = lookup_join(customer_groups, member_counts, ["group_id"], "left")
    return with_counts.selectExpr(
        "customer_id", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )
