"""Table specs for the ingestion jobs. Other jobs declare their specs in their own modules."""

from dataclasses import replace

from tillstream.functions.rules import RANGE_CONSTRAINTS
from tillstream.schemas import (
    BYTES,
    EVENT_COLUMNS,
    TIMESTAMP,
    INT,
    LONG,
    POSITION_KEY,
    POSITION_COLUMNS,
    SALES_METRIC_COLUMNS,
    TEXT,
    WINDOW_KEY,
    WINDOW_COLUMNS,
    build_schema,
)
from tillstream.tables.base import Partitioning, TableSpec

_STORED_EVENT_COLUMNS = {**EVENT_COLUMNS, "id": LONG, **POSITION_COLUMNS}
LOAD_COLUMNS = {"spark_batch_id": LONG, "loaded_at": TIMESTAMP}

RAW_EVENTS = TableSpec(
    "raw_order_events",
    build_schema(
        {**_STORED_EVENT_COLUMNS, "received_at": TIMESTAMP}, nullable=("city",)
    ),
    key=("event_id",),
    also_unique=POSITION_KEY,
    serial="id",
    load_time="received_at",
    checks=RANGE_CONSTRAINTS,
    uuids=("event_id",),
    partitioning=Partitioning.by_serial("id"),
)

EVENT_LOG = TableSpec(
    "spark_order_events",
    build_schema(
        {**_STORED_EVENT_COLUMNS, "kafka_timestamp": TIMESTAMP, **LOAD_COLUMNS},
        nullable=("city", "kafka_timestamp"),
    ),
    key=("event_id",),
    also_unique=POSITION_KEY,
    serial="id",
    load_time="loaded_at",
    checks=RANGE_CONSTRAINTS,
    uuids=("event_id",),
    partitioning=Partitioning.by_serial("id"),
)

MINUTE_SALES = TableSpec(
    "minute_sales_agg",
    build_schema({**WINDOW_COLUMNS, **SALES_METRIC_COLUMNS, **LOAD_COLUMNS}),
    key=WINDOW_KEY,
    load_time="loaded_at",
    partitioning=Partitioning.by_days("window_start", 32),
)

QUARANTINE = TableSpec(
    "quarantined_messages",
    build_schema(
        {**POSITION_COLUMNS, "reason": TEXT, "field_name": TEXT, "payload": BYTES},
        nullable=("field_name", "payload"),
    ),
    key=POSITION_KEY,
    partitioning=Partitioning.by_serial("kafka_offset"),
)

EVENT_LOG_QUARANTINE = replace(QUARANTINE, name="event_log_quarantine")

OFFSET_COMMITS = TableSpec(
    "offset_commits",
    build_schema(
        {
            "consumer_group": TEXT,
            "kafka_topic": TEXT,
            "kafka_partition": INT,
            "next_offset": LONG,
            "committed_at": TIMESTAMP,
        }
    ),
)
