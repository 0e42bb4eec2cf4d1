"""Match new orders to their payments, regardless of arrival order.

A stream-stream join would pair every ``created`` line of an order with every ``paid`` line. This job
reduces each order to its earliest ``created`` event before joining payments, so the cost stays linear.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import rules, utc
from tillstream.functions.lifecycle import first_time, has_status
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join
from tillstream.schemas import TIMESTAMP, LONG, TEXT, build_schema
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    EVENT_TRIGGER,
    Reporter,
    log_report,
    start_stream,
)
from tillstream.tables import Partitioning, Table, TableSpec, open_table
from tillstream.workspace import MeasuredFrame, cached

PAYMENT_MATCHES = TableSpec(
    "payment_matches",
    build_schema(
        {
            "order_id": LONG,
            "created_at": TIMESTAMP,
            "paid_at": TIMESTAMP,
            "outcome": TEXT,
        },
        nullable=("paid_at",),
    ),
    key=("order_id",),
    partitioning=Partitioning.by_id("order_id"),
)

# State tables in the checkpoint directory. All payment timestamps are retained, because an earlier
# "created" event may still arrive and change which payment matches first. Only min and max values
# are read from these tables, so duplicate rows from a replay are harmless.
_PAYMENTS = TableSpec(
    "payment_times",
    build_schema({"order_id": LONG, "paid_at": TIMESTAMP}),
    partitioning=Partitioning.by_id("order_id"),
)
_TOPIC_CLOCK = TableSpec("topic_clock", build_schema({"sent_micros": LONG}))

# The few orders that can still expire, stored separately so that batches need not scan paid or expired orders.
_WAITING_ORDERS = TableSpec(
    "waiting_orders", build_schema({"order_id": LONG, "created_at": TIMESTAMP})
)


def start_payment_matching(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = EVENT_TRIGGER,
    time_to_pay: timedelta = timedelta(minutes=30),
    report: Reporter = log_report,
) -> StreamingQuery:
    """Track each created order's outcome: ``paid`` within ``time_to_pay``, ``expired`` or ``waiting``.

    Expiry is measured against the latest Kafka timestamp of any message, so an order can expire without
    receiving a new event, and replaying the topic produces the same outcomes.
    """
    matcher = _PaymentMatcher(
        matches=target.create(),
        payments=open_table(source.spark, checkpoint, _PAYMENTS),
        waiting=open_table(source.spark, checkpoint, _WAITING_ORDERS),
        clock=open_table(source.spark, checkpoint, _TOPIC_CLOCK),
        time_to_pay=time_to_pay,
    )
    # Any message can advance the clock, but only potential "created" or "paid" events need parsing.
    payload = F.when(decoding.may_have_status("created", "paid"), F.col("msg_value"))
    stream = decoding.decode(
        source.read_stream().withColumn("msg_value", payload)
    ).select(
        F.unix_micros("kafka_timestamp").alias("sent_micros"),
        (rules.passes_table_rules() & has_status("created", "paid")).alias("relevant"),
        "order_id",
        "status",
        "event_time",
    )
    return start_stream(
        stream,
        matcher.write,
        job="payment_matching",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )


@dataclass(frozen=True)
class _PaymentMatcher:
    matches: Table
    payments: Table
    waiting: Table
    clock: Table
    time_to_pay: timedelta

    @property
    def _deadline(self) -> Column:
        return utc.add_duration("created_at", self.time_to_pay)

    def write(self, messages: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(messages, newest=F.max("sent_micros")) as batch:
            if not batch.rows:
                return {"changed": 0}
            is_overdue = self._deadline < self._advance_clock(batch.figures["newest"])
            events = batch.frame.where("relevant")
            self.payments.append(
                events.where(has_status("paid")).selectExpr(
                    "order_id", "event_time AS paid_at"
                )
            )

            outcome = (
                F.when(F.isnotnull("paid_at"), "paid")
                .when(is_overdue, "expired")
                .otherwise("waiting")
            )
            with (
                cached(
                    events.groupBy("order_id").agg(
                        first_time("created").alias("created_at")
                    )
                ) as batch_orders,
                cached(self._orders_to_judge(batch_orders, is_overdue)) as orders,
                cached(
                    self._with_first_payment(orders).withColumn("outcome", outcome)
                ) as order_outcomes,
            ):
                # Upsert outcomes first: until they are stored, a replay needs the expiring orders in the waiting table.
                changed_count = self.matches.upsert(order_outcomes.frame, batch_id)
                unaffected_orders = self.waiting.read().join(
                    orders.for_join("order_id"), "order_id", "left_anti"
                )
                newly_waiting = order_outcomes.frame.where(
                    "outcome = 'waiting'"
                ).select(*unaffected_orders.columns)
                self.waiting.replace(unaffected_orders.union(newly_waiting))
                return {"changed": changed_count}

    def _advance_clock(self, sent_micros: int) -> Column:
        """Persist ``sent_micros`` if it is the latest Kafka timestamp so far, and return the latest as a literal."""
        stored = self.clock.read().first()
        if stored is not None and stored.sent_micros >= sent_micros:
            return utc.timestamp_literal(stored.sent_micros)
        self.clock.replace(
            self.clock.spark.sql("SELECT :sent AS sent_micros", {"sent": sent_micros})
        )
        return utc.timestamp_literal(sent_micros)

    def _orders_to_judge(
        self, batch_orders: MeasuredFrame, is_overdue: Column
    ) -> DataFrame:
        """Return the earliest creation time of each order that is in the batch or has just passed its deadline."""
        stored_orders = self.matches.read_matching(batch_orders, "order_id").select(
            "order_id", "created_at"
        )
        creation_times = (
            stored_orders.union(self.waiting.read().where(is_overdue))
            .union(batch_orders.frame)
            .dropna()
        )
        return creation_times.groupBy("order_id").agg(
            F.min("created_at").alias("created_at")
        )

    def _with_first_payment(self, orders: MeasuredFrame) -> DataFrame:
        payments = lookup_join(
            self.payments.read_matching(orders, "order_id"), orders, ["order_id"]
        )
        on_time_payments = payments.where(
            F.col("paid_at").between(F.col("created_at"), self._deadline)
        )
        combined = on_time_payments.unionByName(orders.frame, allowMissingColumns=True)
        return combined.groupBy("order_id", "created_at").agg(
            F.min("paid_at").alias("paid_at")
        )
