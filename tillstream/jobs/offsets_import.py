"""Import consumer group offsets committed on the broker so that raw landing can resume from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import utc
from tillstream.operators import decoding
from tillstream.operators.positions import get_offset_ranges
from tillstream.schemas import TOPIC_PARTITION_KEY
from tillstream.sources.commits import for_every_group, latest_commits
from tillstream.sources.topics import Topic
from tillstream.tables import Table
from tillstream.tables.specs import OFFSET_COMMITS
from tillstream.workspace import materialize

_CONSUMER_PARTITION_KEY = ["consumer_group", *TOPIC_PARTITION_KEY]

_OFFSET_STATUS_EXPR = """CASE
    WHEN first_offset IS NULL THEN 'partition_gone'
    WHEN committed_offset IS NULL THEN 'no_commit'
    WHEN committed_offset < first_offset OR committed_offset - 1 > last_offset THEN 'out_of_range'
    ELSE 'resumed' END"""


def import_offsets(export_path: str, topic: Topic, commits_table: Table) -> DataFrame:
    """Atomically append a starting offset to ``commits_table`` for each exported group and partition of ``topic``.

    The export is Parquet, or a ``.csv`` file with a header, with the same columns as the commits table. A
    group starts from its latest commit (``resumed``), or from the partition's earliest offset if the commit is missing
    (``no_commit``) or ``out_of_range``. Partitions no longer in the topic (``partition_gone``) are skipped.

    Returns each ``committed_offset`` and ``verdict``, and the effective ``start_offset``. Imported offsets keep
    their commit timestamps, so re-importing neither adds rows nor rewinds progress that landing has made since.
    """
    latest_df = materialize(
        latest_commits(_read_export(topic.spark, export_path))
    ).frame
    ranges_df = for_every_group(
        get_offset_ranges(decoding.with_lineage(topic.read())), latest_df
    )
    joined_df = ranges_df.join(
        latest_df.withColumnRenamed("next_offset", "committed_offset"),
        _CONSUMER_PARTITION_KEY,
        "full",
    )
    classified_df = materialize(
        joined_df.withColumn("verdict", F.expr(_OFFSET_STATUS_EXPR))
    ).frame

    start_offsets_df = classified_df.where("verdict != 'partition_gone'").select(
        *_CONSUMER_PARTITION_KEY,
        F.expr(
            "IF(verdict = 'resumed', committed_offset, first_offset) AS next_offset"
        ),
        F.coalesce("committed_at", utc.timestamp_literal(0)).alias("committed_at"),
    )
    commits_table.create().append(
        start_offsets_df.join(
            commits_table.read(), start_offsets_df.columns, "left_anti"
        )
    )
    return classified_df.join(
        latest_commits(commits_table.read()), _CONSUMER_PARTITION_KEY, "left"
    ).selectExpr(
        *_CONSUMER_PARTITION_KEY,
        "committed_offset",
        "verdict",
        "IF(verdict = 'partition_gone', NULL, next_offset) AS start_offset",
    )


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(OFFSET_COMMITS.schema)
    if path.endswith(".csv"):
        return reader.options(
            header=True, enforceSchema=False, mode="FAILFAST", timeZone="UTC"
        ).csv(path)
    return reader.parquet(path)
