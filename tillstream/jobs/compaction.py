"""Compact a topic into a snapshot containing only the latest message per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import offsets
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.topics import FolderTopic

# Offsets are not ordered across partitions, so keys are compacted per partition.
_COMPACTION_KEY = ["msg_topic", "msg_partition", "msg_key"]


def write_latest_per_key(messages_df: DataFrame, folder: str) -> FolderTopic:
    """Write the latest message per key to a new ``folder`` and return it as a readable topic.

    Messages without a key are ignored, and keys whose latest message is a tombstone are dropped.
    """
    message_struct = F.struct(
        *(name for name in MESSAGE_SCHEMA.names if name not in _COMPACTION_KEY)
    )
    latest_df = (
        _filter_keyed_messages(messages_df)
        .groupBy(*_COMPACTION_KEY)
        .agg(F.max_by(message_struct, "msg_offset").alias("last"))
        .select(*_COMPACTION_KEY, "last.*")
    )
    latest_df.where("msg_value IS NOT NULL").select(
        *MESSAGE_SCHEMA.names
    ).write.parquet(folder)
    return FolderTopic(messages_df.sparkSession, folder)


def snapshot_latest_per_key(messages_df: DataFrame, folder: str) -> DataFrame:
    """Write and return the latest message per key. The result's ``superseded`` column counts the key's earlier offsets."""
    bitmaps_df = (
        _filter_keyed_messages(messages_df)
        .groupBy(*_COMPACTION_KEY, offsets.word("msg_offset"))
        .agg(offsets.bits("msg_offset").alias("bits"))
    )
    superseded_df = bitmaps_df.groupBy(*_COMPACTION_KEY).agg(
        (F.sum(F.bit_count("bits")) - 1).alias("superseded")
    )
    return (
        write_latest_per_key(messages_df, folder)
        .read()
        .join(superseded_df, _COMPACTION_KEY)
    )


def _filter_keyed_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.where("octet_length(msg_key) > 0")
