"""Synthetic order events for demos and load tests.

Every value is derived from a hash of the seed and the row's key, so the output for a given seed is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import utc
from tillstream.functions.lifecycle import STATUSES
from tillstream.operators.encoding import with_line_totals

# Inclusive ranges for the generated values.
ID_RANGE = (1, 100_000)
QUANTITY_RANGE = (1, 5)
PRICE_CENTS_RANGE = (1_000, 100_000)

_CITY_STEMS = (
    "Ash",
    "Birch",
    "Clay",
    "Elm",
    "Fern",
    "Hazel",
    "Lark",
    "Mill",
    "Oak",
    "Reed",
    "Stone",
    "Wren",
)
_CITY_SUFFIXES = ("bridge", "bury", "field", "ford", "haven", "mouth", "ton", "wick")


def synthesize_events(
    df: DataFrame, key_cols: Sequence[str], time_col: str, seed: int = 0
) -> DataFrame:
    """Generate one valid event per row of ``df``, timestamped by ``time_col`` and deterministic in ``key_cols``."""

    def hash_key(salt: str) -> Column:
        return F.xxhash64(F.lit(f"{seed}/{salt}"), *key_cols)

    def sample_int(salt: str, bounds: tuple[int, int]) -> Column:
        low, high = bounds
        return F.pmod(hash_key(salt), F.lit(high - low + 1)) + low

    def sample_choice(salt: str, choices: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(choices)), sample_int(salt, (1, len(choices))).cast("int")
        )

    hex_digest = F.md5(F.concat_ws("/", hash_key("id/high"), hash_key("id/low")))
    uuid_v4 = F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
    return with_line_totals(
        df.select(
            uuid_v4.alias("event_id"),
            *(
                sample_int(name, ID_RANGE).alias(name)
                for name in ("order_id", "customer_id", "product_id")
            ),
            sample_int("quantity", QUANTITY_RANGE).cast("int").alias("quantity"),
            (sample_int("price", PRICE_CENTS_RANGE).cast("decimal(12,0)") / 100).alias(
                "unit_price"
            ),
            sample_choice("status", STATUSES).alias("status"),
            F.concat(
                sample_choice("stem", _CITY_STEMS),
                sample_choice("ending", _CITY_SUFFIXES),
            ).alias("city"),
            F.col(time_col).alias("event_time"),
        )
    )


def generate_events(
    spark: SparkSession,
    count: int,
    start: datetime,
    interval: timedelta = utc.SECOND,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` evenly spaced events from ``start``. Changing ``start`` also changes the generated values."""
    event_time = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("id") * utc.to_micros(interval)
    )
    return synthesize_events(
        spark.range(count).withColumn("time", event_time), ["id", "time"], "time", seed
    )


def generate_event_stream(
    spark: SparkSession, rows_per_second: int = 1, seed: int = 0
) -> DataFrame:
    """Generate an unbounded stream of events with current timestamps."""
    rate_stream = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return synthesize_events(rate_stream, ["value", "timestamp"], "timestamp", seed)
