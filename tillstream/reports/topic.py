"""Reports on a topic's partitions and producers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import offsets, utc, wire
from tillstream.operators import decoding
from tillstream.operators.frequent import find_frequent_values
from tillstream.operators.joins import lookup_join
from tillstream.operators.quantiles import exact_percentiles
from tillstream.schemas import EVENT_FIELDS, TOPIC_PARTITION_KEY, POSITION_KEY
from tillstream.workspace import materialize

TRIGGER_SECONDS = (1, 5, 10, 30, 60, 300)


def partition_health(messages: DataFrame) -> DataFrame:
    """Report volume, redeliveries, key skew and incorrectly keyed messages for each partition."""
    message_metadata = decoding.decode(
        messages, ["order_id"], keep=["msg_key", "msg_value"]
    ).selectExpr(
        *POSITION_KEY,
        "IF(octet_length(msg_key) > 0, msg_key, NULL) AS key",
        "coalesce(octet_length(msg_value), 0) AS size",
        "msg_key != binary(string(order_id)) AS mismatch",
    )
    per_position = message_metadata.groupBy(*message_metadata.columns).count()
    per_key = per_position.groupBy(*TOPIC_PARTITION_KEY, "key").agg(
        F.expr("count(*) AS messages"),
        F.expr("sum(count - 1) AS repeated_rows"),
        F.expr("sum(size) AS value_bytes"),
        F.expr("count_if(mismatch AND key IS NOT NULL) AS wrong_key"),
    )
    per_partition = per_key.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.expr("sum(messages) AS messages"),
        F.expr("sum(repeated_rows) AS repeated_rows"),
        F.expr("sum(value_bytes) AS value_bytes"),
        F.expr("sum(IF(key IS NULL, messages, 0)) AS keyless"),
        F.expr("sum(wrong_key) AS wrong_key"),
        F.expr("max(IF(key IS NULL, 0, messages)) AS top_key_messages"),
    )
    topic_messages = F.sum("messages").over(Window.partitionBy("kafka_topic"))
    return per_partition.withColumn("topic_share", F.col("messages") / topic_messages)


def batch_sizes(
    messages: DataFrame, trigger_intervals: Sequence[int] = TRIGGER_SECONDS
) -> DataFrame:
    """Estimate message counts of non-empty micro-batches for each trigger interval, given in seconds.

    The cluster must process the largest batches within one interval, or the stream falls behind.
    """
    second = utc.period_index("msg_timestamp", utc.SECOND).alias("second")
    batches = (
        messages.groupBy(second)
        .agg(F.count("*").alias("messages"))
        .withColumn("trigger_seconds", F.explode(F.lit(list(trigger_intervals))))
        .groupBy(
            "trigger_seconds",
            F.floor(F.col("second") / F.col("trigger_seconds")).alias("batch"),
        )
        .agg(F.sum("messages").alias("messages"))
    )
    percentiles = {"p50_messages": 50, "p99_messages": 99, "most_messages": 100}
    sizes = exact_percentiles(
        materialize(batches).frame, ["trigger_seconds"], "messages", percentiles
    )
    return sizes.withColumnRenamed("row_count", "batches")


def resent_events(messages: DataFrame) -> DataFrame:
    """Find storable events duplicated across Kafka positions. Multiple versions mean the duplicates conflict.

    A cheap count by id first finds the few duplicated ids, so the distinct counts run only on their rows.
    """
    events = materialize(decoding.decode_storable_events(messages)).frame
    duplicate_ids = materialize(
        events.groupBy("event_id").count().where("count > 1").drop("count")
    )
    return (
        lookup_join(events, duplicate_ids, ["event_id"], keys_from=events)
        .groupBy("event_id")
        .agg(
            F.count_distinct(*POSITION_KEY).alias("copies"),
            F.count_distinct(*TOPIC_PARTITION_KEY).alias("partitions_used"),
            F.count_distinct(F.struct(*EVENT_FIELDS)).alias("versions"),
            F.min("kafka_timestamp").alias("first_sent"),
            F.max("kafka_timestamp").alias("last_sent"),
        )
        .where("copies > 1")
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """List every top-level key and JSON type that producers send, and whether the event schema declares the key."""
    entries = F.explode(wire.top_level_values(F.col("msg_value").cast("string"))).alias(
        "field_name", "value"
    )
    typed = messages.select("*", entries).withColumn(
        "json_type", wire.json_type(F.col("value"))
    )
    bitmaps = typed.groupBy(
        "field_name",
        "json_type",
        "msg_topic",
        "msg_partition",
        offsets.word("msg_offset"),
    ).agg(
        offsets.bits("msg_offset").alias("bits"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    return bitmaps.groupBy(
        "field_name",
        "json_type",
        F.col("field_name").isin(*EVENT_FIELDS).alias("declared"),
    ).agg(
        F.sum(F.bit_count("bits")).alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def hot_keys(
    messages: DataFrame,
    fields: Sequence[str] = ("order_id", "customer_id", "product_id"),
    share: float = 0.01,
) -> DataFrame:
    """Find each field's heavy hitters: every value in at least ``share`` of its rows, and none below half that."""
    values = decoding.decode(messages, fields).unpivot(
        [], list(fields), "field_name", "hot_value"
    )
    frequent = find_frequent_values(
        values, "hot_value", share=0.75 * share, error=share / 10, by=["field_name"]
    )
    return frequent.withColumnRenamed("all_rows", "field_rows")
