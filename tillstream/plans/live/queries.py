"""Streaming queries. Each processes a snapshot's topic backlog and returns the resulting table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.snapshot import Snapshot
from tillstream.streaming import dashboards
from tillstream.streaming.order_state import ORDER_STATE, start_order_state
from tillstream.streaming.payment_bursts import PAYMENT_BURSTS, start_payment_bursts
from tillstream.streaming.payment_matching import (
    PAYMENT_MATCHES,
    start_payment_matching,
)
from tillstream.streaming.price_check import PRICE_ALERTS, start_price_check
from tillstream.streaming.runner import BACKLOG_TRIGGER
from tillstream.streaming.sessions import CUSTOMER_SESSIONS, start_customer_sessions
from tillstream.tables import TableSpec


def sliding_city_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per city over five-minute windows that slide every minute.

    Returns one row per window and city, giving dashboards a smoother series than one-minute windows. Each
    sale falls into five windows, and sales without a city are grouped separately.
    """
    return _replay_and_read(
        Snapshot(spark, data_dir), dashboards.start_city_sales, dashboards.CITY_SALES
    )


def topic_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, invalid messages and late events per minute.

    Returns one row per minute of send time and category, to detect faulty producers early. The category is
    the event status, ``other`` for an unknown status, or ``invalid``. An event is late if it was sent more
    than two minutes after its event time.
    """
    return _replay_and_read(
        Snapshot(spark, data_dir),
        dashboards.start_topic_health,
        dashboards.TOPIC_HEALTH,
    )


def top_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each ten-minute window.

    Returns one row per window and rank. Ties are broken by lowest product id.
    """
    return _replay_and_read(
        Snapshot(spark, data_dir),
        dashboards.start_top_products,
        dashboards.TOP_PRODUCTS,
    )


def order_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every order in the raw table or on the topic.

    Returns one row per order, so its state can be looked up without scanning its events. Status and customer
    come from the latest event, with ties broken in favor of the later lifecycle stage.
    """
    snapshot = Snapshot(spark, data_dir)
    return _replay_and_read(
        snapshot, start_order_state, ORDER_STATE, history=snapshot.raw
    )


def payment_matching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new order as paid within 30 minutes, expired or awaiting payment.

    Returns one row per created order, for sending reminders and releasing stock. The timeout starts at the
    order's first creation event, and the latest message on the topic defines the current time.
    """
    return _replay_and_read(
        Snapshot(spark, data_dir), start_payment_matching, PAYMENT_MATCHES
    )


def customer_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's order and payment events.

    Returns one row per session, with its events and the amount paid. A session ends after more than 15
    minutes of inactivity. Open sessions are included.
    """
    sessions = _replay_and_read(
        Snapshot(spark, data_dir), start_customer_sessions, CUSTOMER_SESSIONS
    )
    return sessions.drop("filed_under", "stream_id", "spark_batch_id")


def payment_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments that are a customer's third or later for different orders within ten minutes.

    One alert per customer and order, to stop a stolen card or account while it is in use. Each says how
    many orders were paid in those minutes, ties included, and when the first of them was.
    """
    return _replay_and_read(
        Snapshot(spark, data_dir), start_payment_bursts, PAYMENT_BURSTS
    ).drop("paid_hour")


def price_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments priced at less than half or more than twice the product's reference price.

    Returns one alert per Kafka position, to catch mistyped prices while they are still being charged. The
    reference price is the median paid price in the event log and requires at least three payments.
    """
    snapshot = Snapshot(spark, data_dir)
    return _replay_and_read(
        snapshot, start_price_check, PRICE_ALERTS, history=snapshot.log
    )


def _replay_and_read(
    snapshot: Snapshot,
    start_query: Callable[..., StreamingQuery],
    spec: TableSpec,
    **options,
) -> DataFrame:
    target = snapshot.new_table(spec)
    start_query(
        snapshot.topic, target, snapshot.checkpoint, trigger=BACKLOG_TRIGGER, **options
    ).awaitTermination()
    return target.read()
