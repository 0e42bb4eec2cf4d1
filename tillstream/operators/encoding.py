"""Encode order events as topic message keys and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import wire
from tillstream.schemas import EVENT_FIELDS, LINE_AMOUNT, PRICE


def with_line_totals(events: DataFrame) -> DataFrame:
    """Round prices to cents (half away from zero) and compute line totals. Values that overflow become null."""
    rounded_df = events.withColumn(
        "unit_price", F.round("unit_price", 2).try_cast(PRICE)
    )
    line_total = (F.col("quantity") * F.col("unit_price")).try_cast(LINE_AMOUNT)
    return rounded_df.withColumn("line_total", line_total).select(*EVENT_FIELDS)


def encode(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize events to ``msg_key`` and ``msg_value``. Keying by order keeps an order in one partition."""
    return events.select(
        wire.encode_event_key().alias("msg_key"),
        wire.encode_event_value().alias("msg_value"),
        *keep,
    )
