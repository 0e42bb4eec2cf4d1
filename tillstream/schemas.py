"""Schemas for order events and the messages that carry them."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

PRICE = DecimalType(12, 2)
LINE_AMOUNT = DecimalType(14, 2)
WINDOW_AMOUNT = DecimalType(18, 2)
TOTAL_AMOUNT = DecimalType(24, 2)


def build_schema(
    columns: Mapping[str, DataType], nullable: Collection[str] = ()
) -> StructType:
    """Build a schema in which only the ``nullable`` columns allow nulls."""
    return StructType(
        [
            StructField(name, data_type, name in nullable)
            for name, data_type in columns.items()
        ]
    )


# An order event records one status of one order line. Fields are listed in serialization order.
EVENT_COLUMNS = {
    "event_id": TEXT,
    "order_id": LONG,
    "customer_id": LONG,
    "product_id": LONG,
    "quantity": INT,
    "unit_price": PRICE,
    "line_total": LINE_AMOUNT,
    "status": TEXT,
    "city": TEXT,
    "event_time": TIMESTAMP,
}
EVENT_FIELDS = tuple(EVENT_COLUMNS)
REQUIRED_FIELDS = tuple(name for name in EVENT_FIELDS if name != "city")

# A message's position in Kafka. Positions sort by topic, then partition, then offset.
POSITION_COLUMNS = {"kafka_topic": TEXT, "kafka_partition": INT, "kafka_offset": LONG}
POSITION_KEY = tuple(POSITION_COLUMNS)
TOPIC_PARTITION_KEY = ("kafka_topic", "kafka_partition")

WINDOW_COLUMNS = {"window_start": TIMESTAMP, "window_end": TIMESTAMP}
WINDOW_KEY = tuple(WINDOW_COLUMNS)

SALES_METRIC_COLUMNS = {
    "orders_count": LONG,
    "items_count": LONG,
    "revenue": WINDOW_AMOUNT,
}
SALES_METRICS = tuple(SALES_METRIC_COLUMNS)

MESSAGE_SCHEMA = build_schema(
    {
        "msg_key": BYTES,
        "msg_value": BYTES,
        "msg_topic": TEXT,
        "msg_partition": INT,
        "msg_offset": LONG,
        "msg_timestamp": TIMESTAMP,
        "msg_timestamp_type": INT,
    },
    nullable=("msg_key", "msg_value"),
)

# An event before it is published: the price is not rounded yet and there is no line total.
PENDING_EVENT_SCHEMA = StructType(
    [
        StructField(name, DecimalType(16, 4) if name == "unit_price" else data_type)
        for name, data_type in EVENT_COLUMNS.items()
        if name != "line_total"
    ]
)
