"""Shared test data builders and assertion helpers. All events and payloads are synthetic."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.plans.cross_check import load_cross_check_sql
from tillstream.schemas import MESSAGE_SCHEMA, PENDING_EVENT_SCHEMA
from tillstream.tables import specs

SNAPSHOT_SCHEMAS = {
    "order_topic": MESSAGE_SCHEMA,
    "kiosk_topic": MESSAGE_SCHEMA,
    "pending_order_events": PENDING_EVENT_SCHEMA,
    **{
        s.name: s.schema
        for s in (
            specs.RAW_EVENTS,
            specs.EVENT_LOG,
            specs.MINUTE_SALES,
            specs.OFFSET_COMMITS,
        )
    },
}

ABSENT = object()


def at(time_of_day, day="2024-01-01"):
    return datetime.fromisoformat(f"{day}T{time_of_day}+00:00")


def make_uuid(number):
    return str(UUID(int=0xABCDEF << 104 | number))


def make_event(number=1, **overrides):
    """Build a valid paid event, omitting any field set to ``ABSENT``."""
    defaults = {
        "event_id": make_uuid(number),
        "order_id": 7,
        "customer_id": 8,
        "product_id": 9,
        "quantity": 3,
        "unit_price": Decimal("12.50"),
        "line_total": Decimal("37.50"),
        "status": "paid",
        "city": "Oslo",
        "event_time": at("10:00:05.123456"),
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def stored(number, offset, loaded_at=at("11:00:00"), **overrides):
    """Build an event row with the ingestion metadata columns of both event tables."""
    position = {
        "kafka_topic": "order-events",
        "kafka_partition": 0,
        "kafka_offset": offset,
    }
    metadata = {"id": number, "spark_batch_id": 0, "kafka_timestamp": None}
    return make_event(
        number,
        **position | metadata | overrides,
        loaded_at=loaded_at,
        received_at=loaded_at,
    )


def as_json(value):
    return json.dumps(
        value,
        default=lambda item: (
            item.isoformat() if isinstance(item, datetime) else float(item)
        ),
    )


def make_message(
    payload, offset=0, partition=0, sent=at("10:00:06"), key=b"7", topic="order-events"
):
    """Build a Kafka message. Bytes and None payloads pass through; anything else is serialized as JSON."""
    value = (
        payload
        if payload is None or isinstance(payload, bytes)
        else as_json(payload).encode()
    )
    return dict(
        zip(MESSAGE_SCHEMA.names, (key, value, topic, partition, offset, sent, 0))
    )


def make_arrow_table(schema, rows):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def frame(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def write_snapshot(folder, **tables):
    for name, schema in SNAPSHOT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return round(value, 9) if isinstance(value, float) else value


def records(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return [dict(zip(df.columns, map(_normalize_value, row))) for row in df.collect()]


def to_multiset(rows, *columns):
    """Return the given columns of a DataFrame or list of dictionaries as a multiset of tuples."""
    rows = rows if isinstance(rows, list) else records(rows)
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def run_sql(folder, statement):
    """Run a DuckDB statement against a snapshot and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SNAPSHOT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        return columns, [
            dict(zip(columns, map(_normalize_value, row))) for row in cursor.fetchall()
        ]


def expected_rows(folder, plan):
    return run_sql(folder, load_cross_check_sql(plan))[1]


def assert_matches_sql(result_df, folder, plan):
    columns, expected = run_sql(folder, load_cross_check_sql(plan))
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(expected)


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given files so that any code reading them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path in contents:
        path.write_bytes(b"spoilt")
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)
