"""Consumer group reports: lag, offset rewinds, pauses and replay offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import offsets, utc
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    SortedGroups,
    lead_struct,
    lag_struct,
    count_before,
)
from tillstream.schemas import TOPIC_PARTITION_KEY
from tillstream.sources.commits import for_every_group, latest_commits
from tillstream.workspace import materialize


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the lag per consumer group and partition, and whether the committed offset has expired.

    Committed offsets split each partition into ranges. Messages are counted once per range, and a group's
    lag is the sum of the ranges from its commit onward, so message rows are not duplicated per group.
    """
    latest_offsets = materialize(latest_commits(commits)).frame
    commit_ranges = materialize(
        _aggregate_commit_ranges(messages, latest_offsets)
    ).frame

    group_partitions = for_every_group(
        commit_ranges.groupBy(*TOPIC_PARTITION_KEY).agg(*_commit_range_aggregates()),
        latest_offsets,
    )
    return group_partitions.join(
        _unread_since_commit(latest_offsets, commit_ranges),
        ["consumer_group", *TOPIC_PARTITION_KEY],
        "left",
    ).selectExpr(
        "consumer_group",
        *TOPIC_PARTITION_KEY,
        "committed_offset",
        "last_offset + 1 AS end_offset",
        "IF(committed_offset IS NULL, messages, coalesce(unread, 0)) AS unread_messages",
        "IF(committed_offset IS NULL, oldest, unread_since) AS oldest_unread",
        "coalesce(committed_offset < first_offset, false) AS expired",
    )


def _aggregate_commit_ranges(
    messages: DataFrame, latest_offsets: DataFrame
) -> DataFrame:
    """Aggregate the distinct messages between consecutive committed offsets.

    ``next_offset`` is the start of each range, or null for the range below the lowest committed offset.
    """
    boundaries = materialize(
        latest_offsets.groupBy(*TOPIC_PARTITION_KEY).agg(
            F.collect_set("next_offset").alias("marks")
        )
    )
    lineage = decoding.with_lineage(messages).select(*decoding.LINEAGE_FIELDS)
    with_boundaries = lookup_join(
        lineage, boundaries, TOPIC_PARTITION_KEY, "left", keys_from=lineage
    )
    range_start = F.expr(
        "array_max(filter(marks, mark -> mark <= kafka_offset)) AS next_offset"
    )
    word_stats = with_boundaries.groupBy(
        *TOPIC_PARTITION_KEY, range_start, offsets.word("kafka_offset")
    ).agg(
        F.bit_count(offsets.bits("kafka_offset")).alias("messages"),
        F.min("kafka_timestamp").alias("oldest"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )
    return word_stats.groupBy(*TOPIC_PARTITION_KEY, "next_offset").agg(
        *_commit_range_aggregates()
    )


def _commit_range_aggregates() -> list[Column]:
    return [
        F.sum("messages").alias("messages"),
        F.min("oldest").alias("oldest"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]


def _unread_since_commit(
    latest_offsets: DataFrame, commit_ranges: DataFrame
) -> DataFrame:
    """Aggregate the ranges at or after each commit. A window partition has at most two rows per consumer group."""
    offset_desc_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy(
        F.desc_nulls_last("next_offset")
    )
    return latest_offsets.unionByName(commit_ranges, allowMissingColumns=True).select(
        "consumer_group",
        *TOPIC_PARTITION_KEY,
        F.col("next_offset").alias("committed_offset"),
        F.sum("messages").over(offset_desc_window).alias("unread"),
        F.min("oldest").over(offset_desc_window).alias("unread_since"),
    )


def consumer_rewinds(commits: DataFrame) -> DataFrame:
    """Return commits that moved a group's offset backward on a partition. Timestamp ties use the lowest offset."""
    consumer_key = ["consumer_group", *TOPIC_PARTITION_KEY]
    deduplicated = materialize(
        commits.groupBy(*consumer_key, "committed_at").agg(
            F.min("next_offset").alias("next_offset")
        )
    )
    history = (
        SortedGroups.of(deduplicated, consumer_key, ["committed_at"])
        .scan(before=lag_struct("next_offset"))
        .rows
    )
    offset_changes = history.select(
        *consumer_key,
        "committed_at",
        F.col("before.next_offset").alias("previous_offset"),
        "next_offset",
    )
    return offset_changes.where("next_offset < previous_offset")


def consumer_pauses(
    commits: DataFrame, idle_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return periods longer than ``idle_threshold`` in which a group made no commit on any partition.

    A group that has not resumed has a null ``resumed_at``, and its pause is measured up to the last commit
    of any group. A pause cannot fit inside a time bucket of length ``idle_threshold``, so only the first
    and last commit of each bucket need to be sorted.
    """
    buckets = commits.groupBy(
        "consumer_group",
        utc.period_index("committed_at", idle_threshold).alias("stretch"),
    ).agg(
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
    )
    buckets = materialize(buckets, end=F.max(F.unix_micros("last_commit")))
    sorted_buckets = SortedGroups.of(buckets, ["consumer_group"], ["stretch"])
    pauses = sorted_buckets.scan(after=lead_struct("first_commit")).rows.selectExpr(
        "consumer_group", "last_commit AS paused_at", "after.first_commit AS resumed_at"
    )
    pause_end = F.coalesce("resumed_at", utc.timestamp_literal(buckets.figures["end"]))
    long_pauses = pauses.where(
        utc.micros_between("paused_at", pause_end) > utc.to_micros(idle_threshold)
    )
    return long_pauses.withColumn(
        "pause_seconds", utc.whole_periods_between("paused_at", pause_end, utc.SECOND)
    )


def replay_offsets(messages: DataFrame) -> DataFrame:
    """Return the starting offsets needed to replay all sales from each hour onward.

    Covers every hour with a sale in any partition. A partition has a row for each such hour up to that of
    its own last sale. A broker can only seek by Kafka timestamp, which misses future-dated sales.
    """
    hour = utc.floor_to_period("event_time", utc.HOUR).alias("hour_start")
    partition_hours = (
        decoding.sales(messages)
        .groupBy(*TOPIC_PARTITION_KEY, hour)
        .agg(F.min("kafka_offset").alias("next_offset"))
    )
    partition_hours = materialize(partition_hours).frame
    all_hours = SortedGroups.whole(
        partition_hours.select("hour_start").distinct(), ["hour_start"]
    )
    hour_index = materialize(all_hours.scan(number=count_before()).rows)

    hour_desc_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy(
        F.desc("number")
    )
    hour_ranges = lookup_join(
        partition_hours, hour_index, ["hour_start"], keys_from=partition_hours
    ).select(
        *TOPIC_PARTITION_KEY,
        F.min("next_offset").over(hour_desc_window).alias("next_offset"),
        F.sequence(
            F.lead("number", default=-1).over(hour_desc_window) + 1, "number"
        ).alias("served"),
    )
    backfilled = lookup_join(
        hour_ranges.withColumn("number", F.explode("served")).drop("served"),
        hour_index,
        ["number"],
    )
    return backfilled.select(*TOPIC_PARTITION_KEY, "hour_start", "next_offset")
