"""Reports on the stored tables: size, freshness, batches and data quality."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import STATUSES, has_status
from tillstream.operators.quantiles import exact_percentiles
from tillstream.schemas import TOPIC_PARTITION_KEY, TOTAL_AMOUNT, WINDOW_KEY
from tillstream.tables import TableSpec
from tillstream.tables.specs import EVENT_LOG, MINUTE_SALES, RAW_EVENTS

_TWO_MINUTES_MICROS = utc.to_micros(timedelta(minutes=2))


def table_checks(raw: DataFrame, log: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the row count, time range and last load time of each of the three tables."""

    def summarize(df: DataFrame, spec: TableSpec, time_col: str) -> DataFrame:
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            F.max(spec.load_time).alias("last_loaded"),
        )

    tables = (
        (raw, RAW_EVENTS, "event_time"),
        (log, EVENT_LOG, "event_time"),
        (mart, MINUTE_SALES, "window_start"),
    )
    return reduce(DataFrame.union, (summarize(*table) for table in tables))


def load_totals(
    messages: DataFrame,
    quarantine: DataFrame,
    raw: DataFrame,
    log: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Return one row of totals for reconciling a topic with the output of the ingestion jobs."""
    datasets = {
        "messages": messages,
        "rejected": quarantine,
        "raw_rows": raw,
        "log_rows": log,
    }
    mart_totals = mart.agg(
        F.count("*").alias("mart_windows"),
        metrics.coalesce_zero(F.sum("items_count")).alias("mart_items"),
        metrics.amount("revenue").alias("mart_revenue"),
    )
    return mart_totals.select(
        *(df.agg(F.count("*")).scalar().alias(name) for name, df in datasets.items()),
        "*",
    )


def get_rows_added_since(events: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the rows added to an event table since a ``previous`` snapshot. Relies on monotonically increasing ids."""
    return events.where(F.col("id") > (previous.agg(F.max("id")).first()[0] or 0))


def latest_windows(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent rows of the mart, ranked newest first."""
    latest = mart.orderBy(F.desc("window_start"), F.desc("window_end")).limit(limit)
    # Rank after the limit, so only a few rows are collected into the sorted array.
    row = F.struct(
        *WINDOW_KEY, *(name for name in mart.columns if name not in WINDOW_KEY)
    )
    ranked = latest.agg(
        F.sort_array(F.collect_list(row), asc=False).alias("rows")
    ).select(F.posexplode("rows"))
    return ranked.select((F.col("pos") + 1).alias("recency"), "col.*")


def rows_per_batch(log: DataFrame) -> DataFrame:
    """Summarize what each batch wrote to the event log. Batch ids can reset, so the key includes the load date."""
    batch_key = ["load_date", "spark_batch_id"]
    per_partition = (
        log.withColumn("load_date", utc.to_utc_date("loaded_at"))
        .groupBy(*batch_key, *TOPIC_PARTITION_KEY)
        .agg(
            F.count("*").alias("rows_written"),
            F.min("kafka_timestamp").alias("first_sent"),
            F.max("kafka_timestamp").alias("last_sent"),
            F.max("loaded_at").alias("finished_at"),
        )
    )
    return per_partition.groupBy(*batch_key).agg(
        F.sum("rows_written").alias("rows_written"),
        F.count("*").alias("partitions_read"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.max("finished_at").alias("finished_at"),
    )


def event_audit(raw: DataFrame) -> DataFrame:
    """Return one row per stored event and data quality issue that the table's constraints do not catch."""
    excess = F.expr("line_total - quantity * unit_price")
    checks = {
        "total_mismatch": excess != 0,
        "unknown_status": ~has_status(*STATUSES),
        "future_time": utc.micros_between("received_at", "event_time")
        > _TWO_MINUTES_MICROS,
        "blank_city": F.trim("city") == "",
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    violations = (
        raw.where(reduce(or_, checks.values()))
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
    total_excess = F.when(F.col("finding") == "total_mismatch", excess).cast(
        TOTAL_AMOUNT
    )
    return violations.select(
        "event_id", "finding", "order_id", total_excess.alias("total_excess")
    )


def city_spellings(events: DataFrame) -> DataFrame:
    """Map each city to its most frequent spelling, ignoring case, padding and Unicode normalization form.

    Reports match cities exactly, so join to this lookup table to treat spelling variants as one city.
    """
    spellings = (
        events.where(F.trim("city") != "")
        .groupBy("city")
        .agg(F.count("*").alias("events"))
    )
    # The collation alone would treat sharp s (U+00DF) as distinct from its uppercase form, "SS".
    normalized_city = F.collate(F.upper(F.trim("city")), "UNICODE_CI")
    frequency_window = Window.partitionBy(normalized_city).orderBy(
        F.desc("events"), "city"
    )
    return spellings.withColumn("usual_city", F.first("city").over(frequency_window))


def load_latency(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from event time to load time, per table and load hour."""

    def compute_latencies(df: DataFrame, spec: TableSpec) -> DataFrame:
        return df.select(
            F.lit(spec.name).alias("table_name"),
            utc.floor_to_period(spec.load_time, utc.HOUR).alias("load_hour"),
            utc.micros_between("event_time", spec.load_time).alias("latency"),
        )

    return exact_percentiles(
        compute_latencies(raw, RAW_EVENTS).union(compute_latencies(log, EVENT_LOG)),
        ["table_name", "load_hour"],
        "latency",
        {"p50_micros": 50, "p95_micros": 95, "p99_micros": 99},
        counts={"over_two_minutes": F.col("latency") > _TWO_MINUTES_MICROS},
    )
