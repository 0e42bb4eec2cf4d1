"""Skew-aware exact deduplication that resolves the most frequent texts without a shuffle.

A Misra-Gries summary finds candidate heavy hitters, and an exact count verifies them and selects the
row to keep for each digest. This small table is broadcast, so their duplicates are resolved map-side.
All other digests are guaranteed to be rare and go through a regular shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.columns import ascii_lower, row_key, text_or_empty
from tillstream.llm.groups import apply_dedup_decisions
from tillstream.workspace import MeasuredFrame, materialize_to_parquet

# A single task merges all per-partition summaries, so this bounds its input size.
_MAX_SUMMARIES = 2048


def exact_duplicates(docs: DataFrame, counters: int = 8192) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after lowercasing A-Z; null is treated as empty. The largest id
    in each group is kept, and a null id only if there is no other. Duplicate rows each count toward
    ``group_size`` and share the same ``kept`` value. Texts are compared in full, other columns are
    ignored, and empty input produces empty output.

    ``counters`` is the summary size, at most 10,000. It bounds the broadcast size, and groups with more
    than ``1 / counters`` of the rows are never shuffled. It does not affect the result.
    """
    digests = _compute_digests(docs)
    frequent, rare = _resolve_duplicate_groups(
        digests.frame, find_heavy_hitters(digests, counters)
    )
    return frequent.unionByName(rare).select(
        "row_key.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = 8192) -> DataFrame:
    """Keep one row, with all its columns, from each group reported by ``exact_duplicates``."""
    digests = _compute_digests(docs)
    heavy_hitters = find_heavy_hitters(digests, counters)
    frequent, rare = _resolve_duplicate_groups(digests.frame, heavy_hitters)
    keyed = docs.select(
        F.struct("*").alias("row"), row_key(), _text_digest().alias("own_digest")
    )
    prefiltered = keyed.join(
        F.broadcast(heavy_hitters),
        F.expr("own_digest = digest AND row_key != winner"),
        "left_anti",
    )
    return apply_dedup_decisions(
        prefiltered.select("row.*"), frequent.where("kept").unionByName(rare)
    )


def find_heavy_hitters(digests: MeasuredFrame, counters: int) -> DataFrame:
    """Return ``(digest, winner, group_size)`` for duplicated digests in more than ``1 / counters`` of the rows."""
    hashed = digests.frame.withColumn("label", F.xxhash64("digest"))
    # freqItems is Spark's Misra-Gries summary. It has no false negatives but may return false positives.
    summary = hashed.coalesce(_MAX_SUMMARIES).freqItems(["label"], support=1 / counters)
    candidates = summary.select(F.explode("label_freqItems").alias("label"))
    exact_counts = (
        hashed.join(F.broadcast(candidates), "label", "left_semi")
        .groupBy("digest")
        .agg(F.max("row_key").alias("winner"), F.count("*").alias("group_size"))
    )
    return materialize_to_parquet(
        exact_counts.where(F.col("group_size") > max(1, digests.rows // counters))
    ).frame


def _text_digest() -> Column:
    return F.unhex(F.sha2(ascii_lower(text_or_empty()), 256))


def _compute_digests(docs: DataFrame) -> MeasuredFrame:
    return materialize_to_parquet(
        docs.select(row_key(), _text_digest().alias("digest"))
    )


def _resolve_duplicate_groups(
    digests: DataFrame, heavy_hitters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by frequent and rare digest, adding ``winner``, ``group_size`` and ``kept`` to both."""
    digest_window = Window.partitionBy("digest")
    frequent = digests.join(F.broadcast(heavy_hitters), "digest")
    rare = digests.join(F.broadcast(heavy_hitters), "digest", "left_anti").withColumns(
        {
            "winner": F.max("row_key").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("row_key") == F.col("winner")
    return frequent.withColumn("kept", is_kept), rare.withColumn("kept", is_kept)
