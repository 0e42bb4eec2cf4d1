"""Detect offset ranges that are missing from the event tables.

A skewed partition may hold a third of all rows, so its offsets cannot be sorted in one task, and matching
the other table's rows to gaps would require a range join. Running counts avoid both. Each table's stored
offsets are numbered within their partition. A gap lies between the k-th offset and the next, so grouping
on k pairs its boundaries, and the other table's row count in the gap is the difference of two running counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import offsets
from tillstream.operators.ordered import SortedGroups, sum_before
from tillstream.schemas import TOPIC_PARTITION_KEY, POSITION_KEY
from tillstream.tables.specs import EVENT_LOG, RAW_EVENTS
from tillstream.workspace import materialize


def offset_gaps(raw_events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return each gap between a table's stored offsets, with how many of the missing offsets the other table has."""
    boundaries = _find_run_boundaries(
        _unpivot_by_table(_build_offset_bitmaps(raw_events, event_log))
    )
    gaps = boundaries.groupBy("table_name", *TOPIC_PARTITION_KEY, "own_passed").agg(
        F.expr("max(IF(opens_gap, try_add(offset, 1), NULL)) AS gap_start"),
        F.expr("max(IF(opens_gap, NULL, offset - 1)) AS gap_end"),
        F.expr("sum(IF(opens_gap, -other_passed, other_passed)) AS in_other_table"),
    )
    # Drop each partition's two unpaired outer boundaries, and empty gaps where a run continues into the next word.
    return gaps.where("gap_start <= gap_end").selectExpr(
        "table_name",
        *TOPIC_PARTITION_KEY,
        "gap_start",
        "gap_end",
        "gap_end - gap_start + 1 AS missing",
        "in_other_table",
    )


def _build_offset_bitmaps(raw_events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Pack both tables' offsets into 64-bit words, with each table's offset count in the partition's earlier words."""
    positions = raw_events.selectExpr(*POSITION_KEY, "true AS in_raw").union(
        event_log.selectExpr(*POSITION_KEY, "false AS in_raw")
    )
    bitmaps = positions.groupBy(
        *TOPIC_PARTITION_KEY, offsets.word("kafka_offset").alias("word")
    ).agg(
        offsets.bits("kafka_offset", F.col("in_raw")).alias("raw_bits"),
        offsets.bits("kafka_offset", ~F.col("in_raw")).alias("log_bits"),
    )
    with_running_counts = SortedGroups.of(
        materialize(bitmaps), TOPIC_PARTITION_KEY, ["word"]
    ).scan(
        raw_before=sum_before(F.bit_count("raw_bits")),
        log_before=sum_before(F.bit_count("log_bits")),
    )
    return with_running_counts.rows


def _unpivot_by_table(bitmaps: DataFrame) -> DataFrame:
    """Return one row per word and table, with that table's values as ``own_*`` and the other's as ``other_*``."""

    def build_table_struct(
        table_name: str, own_prefix: str, other_prefix: str
    ) -> Column:
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.col(f"{own_prefix}_bits").alias("own_bits"),
            F.col(f"{own_prefix}_before").alias("own_before"),
            F.col(f"{other_prefix}_bits").alias("other_bits"),
            F.col(f"{other_prefix}_before").alias("other_before"),
        )

    table_structs = F.array(
        build_table_struct(RAW_EVENTS.name, "raw", "log"),
        build_table_struct(EVENT_LOG.name, "log", "raw"),
    )
    return bitmaps.select(*TOPIC_PARTITION_KEY, "word", F.inline(table_structs))


def _find_run_boundaries(bitmaps: DataFrame) -> DataFrame:
    """Return the first and last ``offset`` of each contiguous run, with ``opens_gap`` true for the last.

    ``own_passed`` and ``other_passed`` are running counts of each table's offsets up to that gap boundary.
    """
    last_of_run = "own_bits & ~(own_bits >>> 1)"
    first_of_run = "own_bits & ~(own_bits << 1)"
    boundaries = (
        bitmaps.selectExpr(
            "*",
            f"stack(2, true, {last_of_run}, false, {first_of_run}) AS (opens_gap, edge_bits)",
        )
        .selectExpr("*", f"explode(sequence(0, {offsets.WORD_BITS - 1})) AS bit")
        .where("getbit(edge_bits, bit) = 1")
    )
    # Select all bits below the boundary, plus the boundary bit itself if the gap follows it.
    low_bits_mask = "~(IF(opens_gap, -2L, -1L) << bit)"
    return boundaries.selectExpr(
        "table_name",
        *TOPIC_PARTITION_KEY,
        "opens_gap",
        f"word * {offsets.WORD_BITS} + bit AS offset",
        f"own_before + bit_count(own_bits & {low_bits_mask}) AS own_passed",
        f"other_before + bit_count(other_bits & {low_bits_mask}) AS other_passed",
    )
