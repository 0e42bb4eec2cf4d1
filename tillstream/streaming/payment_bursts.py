"""Alerts on customers who pay for several distinct orders within minutes, a sign of a stolen card or account."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tillstream.functions import utc
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import SortedGroups, max_before, sum_before
from tillstream.schemas import TIMESTAMP, LONG, build_schema
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    EVENT_TRIGGER,
    Reporter,
    log_report,
    start_stream,
)
from tillstream.tables import REMOVED, Partitioning, Table, TableSpec, open_table
from tillstream.workspace import MeasuredFrame, cached, materialize

_PAYMENT_COLUMNS = {"customer_id": LONG, "order_id": LONG, "paid_at": TIMESTAMP}
_ALERT_KEY = ("customer_id", "order_id")

# paid_hour is in hours since the epoch, so each partition covers one day.
_DAILY_PARTITIONING = Partitioning("paid_hour", 24)
_CUSTOMER_HOUR_KEY = ("customer_id", "paid_hour")

PAYMENT_BURSTS = TableSpec(
    "payment_bursts",
    build_schema(
        {
            **_PAYMENT_COLUMNS,
            "recent_orders": LONG,
            "burst_start": TIMESTAMP,
            "paid_hour": LONG,
        }
    ),
    key=(*_CUSTOMER_HOUR_KEY, "order_id"),
    partitioning=_DAILY_PARTITIONING,
)

# State tables in the checkpoint directory: each order's current and former first-payment timestamps, one table
# partitioned by order and one by time. Both are append-only. A timestamp is valid until a row marks it as
# superseded, so duplicate rows from a replay are harmless.
_PAYMENTS_BY_ORDER = TableSpec(
    "payments_by_order",
    build_schema(_PAYMENT_COLUMNS),
    partitioning=Partitioning.by_id("order_id"),
)
_PAYMENTS_BY_TIME = TableSpec(
    "payments_by_time",
    build_schema({**_PAYMENT_COLUMNS, "paid_hour": LONG, "superseded": BooleanType()}),
    partitioning=_DAILY_PARTITIONING,
)


def start_payment_bursts(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = EVENT_TRIGGER,
    within: timedelta = timedelta(minutes=10),
    min_orders: int = 3,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Alert on each payment whose customer paid for at least ``min_orders`` orders in the trailing ``within`` window.

    A payment is a customer's first ``paid`` event for an order. Late data is never dropped: an out-of-order
    payment creates, updates or retracts the alerts for subsequent payments.
    """
    by_order, by_time = (
        open_table(source.spark, checkpoint, spec)
        for spec in (_PAYMENTS_BY_ORDER, _PAYMENTS_BY_TIME)
    )
    detector = _BurstDetector(target.create(), by_order, by_time, within, min_orders)
    paid_events = decoding.decode_storable_events(
        source.read_stream(), ["paid"]
    ).selectExpr(*_ALERT_KEY, "event_time AS paid_at")
    return start_stream(
        paid_events,
        detector.write,
        job="payment_bursts",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )


def count_recent_payments(payments: DataFrame, within: timedelta) -> DataFrame:
    """Compute ``recent_orders`` and ``burst_start`` per customer and ``paid_at`` over the trailing ``within`` window.

    Each timestamp emits a boundary row for both ends of its window. In reverse time order, the window's count
    is the difference between the running totals at its two boundaries. This avoids a self-join on payments,
    and a high-volume customer's rows are split into slices to limit skew.
    """
    payment_counts = payments.groupBy("customer_id", "paid_at").count()
    boundaries = payment_counts.selectExpr(
        "*", "explode(array(false, true)) AS is_start"
    ).selectExpr(
        "customer_id",
        "paid_at",
        "is_start",
        f"IF(is_start, {utc.to_micros(within)}L, 0L) - unix_micros(paid_at) AS age",
        "IF(is_start, 0, count) AS payments",
    )
    reverse_scan = SortedGroups.of(
        materialize(boundaries), ["customer_id"], ["age", "is_start"]
    ).scan(
        later=sum_before(F.col("payments")),
        oldest=max_before(F.expr("IF(is_start, NULL, age)")),
    )
    return reverse_scan.rows.groupBy("customer_id", "paid_at").agg(
        F.expr("max(later) - min(later) AS recent_orders"),
        F.expr("timestamp_micros(-max(oldest)) AS burst_start"),
    )


@dataclass(frozen=True)
class _BurstDetector:
    alerts: Table
    by_order: Table
    by_time: Table
    within: timedelta
    min_orders: int

    def write(self, paid_events: DataFrame, batch_id: int) -> dict[str, int]:
        """Recompute alerts for the customers and hours affected by the batch, and upsert the changes."""
        with cached(
            paid_events.groupBy(*_ALERT_KEY).agg(F.min("paid_at").alias("paid_at"))
        ) as batch:
            payment_changes = materialize(self._news(batch))
        if not payment_changes.rows:
            return {"changed": 0}
        # Write by_order first, so that a replay can look up every timestamp ever appended to by_time.
        self.by_order.append(payment_changes.frame.where("NOT superseded"))
        self.by_time.append(payment_changes.frame)

        affected_hours = _explode_customer_hours(
            payment_changes.frame,
            F.col("paid_hour"),
            _epoch_hour(utc.add_duration("paid_at", self.within)),
        )
        stored_alerts = self.alerts.read_matching(affected_hours, *_CUSTOMER_HOUR_KEY)
        return {
            "changed": self.alerts.upsert(
                _diff_alerts(stored_alerts, self._due_alerts(affected_hours)), batch_id
            )
        }

    def _news(self, batch: MeasuredFrame) -> DataFrame:
        """Return the batch's payments that are the earliest for their order, plus the stored ones they supersede."""
        stored_payments = (
            self.by_order.read_matching(batch, *_ALERT_KEY)
            .distinct()
            .withColumn("is_new", F.lit(False))
        )
        payments = stored_payments.unionByName(
            batch.frame.withColumn("is_new", F.lit(True))
        )
        first_payments = payments.groupBy(*_ALERT_KEY).agg(
            F.min("paid_at").alias("first"),
            F.expr("min(IF(is_new, paid_at, NULL)) AS first_new"),
        )
        payment_changes = payments.join(
            first_payments.where("first = first_new"), list(_ALERT_KEY)
        )
        paid_hour = _epoch_hour("paid_at").alias("paid_hour")
        is_superseded = F.expr("paid_at > first AS superseded")
        return payment_changes.select(
            *_PAYMENT_COLUMNS, paid_hour, is_superseded
        ).distinct()

    def _due_alerts(self, affected_hours: MeasuredFrame) -> DataFrame:
        lookback_start = utc.add_duration(
            utc.period_start(F.col("paid_hour"), utc.HOUR), -self.within
        )
        lookback_hours = _explode_customer_hours(
            affected_hours.frame, _epoch_hour(lookback_start), F.col("paid_hour")
        )
        grouped_payments = self.by_time.read_matching(
            lookback_hours, *_CUSTOMER_HOUR_KEY
        ).groupBy(*_PAYMENT_COLUMNS, "paid_hour")
        payments = materialize(
            grouped_payments.agg(F.bool_or("superseded").alias("superseded")).where(
                "NOT superseded"
            )
        ).frame
        bursts = materialize(
            count_recent_payments(payments, self.within).where(
                F.col("recent_orders") >= self.min_orders
            )
        )
        candidate_alerts = lookup_join(
            payments, bursts, ["customer_id", "paid_at"], keys_from=payments
        )
        return lookup_join(
            candidate_alerts,
            affected_hours,
            _CUSTOMER_HOUR_KEY,
            "left_semi",
            keys_from=payments,
        )


def _epoch_hour(timestamp: Column | str) -> Column:
    return utc.period_index(timestamp, utc.HOUR)


def _explode_customer_hours(
    df: DataFrame, start_hour: Column, end_hour: Column
) -> MeasuredFrame:
    """Return the distinct (customer, hour) pairs from each row's ``start_hour`` to ``end_hour``, inclusive."""
    return materialize(
        df.select(
            "customer_id",
            F.explode(F.sequence(start_hour, end_hour)).alias("paid_hour"),
        ).distinct()
    )


def _diff_alerts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the upserts and tombstones needed to make ``stored`` match ``expected``."""
    key_columns = list(PAYMENT_BURSTS.key)
    alert_values = F.struct("paid_at", "recent_orders", "burst_start")
    joined = stored.select(*key_columns, alert_values.alias("old")).join(
        expected.select(*key_columns, alert_values.alias("new")), key_columns, "full"
    )
    changes = joined.where("NOT old <=> new").withColumn(
        "alert", F.coalesce("new", "old")
    )
    return changes.select(*key_columns, "alert.*", F.isnull("new").alias(REMOVED))
