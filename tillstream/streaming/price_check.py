"""Alerts on payments whose unit price is an outlier relative to the product's median price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.lifecycle import has_status
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join
from tillstream.operators.quantiles import exact_percentiles
from tillstream.schemas import (
    LONG,
    POSITION_KEY,
    POSITION_COLUMNS,
    PRICE,
    TEXT,
    build_schema,
)
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    EVENT_TRIGGER,
    Reporter,
    log_report,
    start_stream,
)
from tillstream.tables import Partitioning, Table, TableSpec
from tillstream.workspace import materialize

_PAYMENT_COLUMNS = {
    **POSITION_COLUMNS,
    "event_id": TEXT,
    "product_id": LONG,
    "unit_price": PRICE,
}

PRICE_ALERTS = TableSpec(
    "price_alerts",
    build_schema({**_PAYMENT_COLUMNS, "usual_price": PRICE, "direction": TEXT}),
    key=POSITION_KEY,
    partitioning=Partitioning.by_serial("kafka_offset"),
)


def compute_median_prices(events: DataFrame, min_payments: int = 3) -> DataFrame:
    """Return the lower median paid price of each product with at least ``min_payments`` payments."""
    medians = exact_percentiles(
        events.where(has_status("paid")),
        ["product_id"],
        "unit_price",
        {"usual_price": 50},
    )
    return medians.where(F.col("row_count") >= min_payments).drop("row_count")


def start_price_check(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    history: DataFrame,
    factor: int = 2,
    trigger: str = EVENT_TRIGGER,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Flag payments priced above the median times ``factor`` or below the median divided by ``factor``.

    Median prices are computed once at startup from the events in ``history``. Alerts are keyed by Kafka
    position, so redelivered messages and replayed batches do not create duplicates.
    """
    target.create()
    median_prices = materialize(compute_median_prices(history))
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    direction = F.when(price * factor < median_price, "low").when(
        price > median_price * factor, "high"
    )

    def write_batch(payments: DataFrame, batch_id: int) -> dict[str, int]:
        checked_payments = lookup_join(
            payments, median_prices, ["product_id"]
        ).withColumn("direction", direction)
        return {
            "alerts": target.upsert(
                checked_payments.where("direction IS NOT NULL").distinct(), batch_id
            )
        }

    stream = decoding.decode_storable_events(source.read_stream(), ["paid"]).select(
        *_PAYMENT_COLUMNS
    )
    return start_stream(
        stream,
        write_batch,
        job="price_check",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )
