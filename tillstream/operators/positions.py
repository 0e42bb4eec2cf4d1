"""Check which Kafka positions a table already contains, without shuffling the table or the incoming rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstream.functions import offsets
from tillstream.functions.literals import text_literal
from tillstream.operators.joins import lookup_join
from tillstream.schemas import TOPIC_PARTITION_KEY, POSITION_KEY
from tillstream.workspace import MeasuredFrame, materialize

# A filter evaluates its ranges sequentially for every row, so a join is used above this limit.
_MAX_FILTER_RANGES = 16


def get_offset_ranges(df: DataFrame) -> DataFrame:
    """Return the ``first_offset`` and ``last_offset`` of each topic partition in ``df``."""
    return df.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def filter_to_offset_ranges(
    target_df: DataFrame, incoming_df: DataFrame, ranges: Sequence[Row]
) -> DataFrame:
    """Filter ``target_df`` to ``ranges``, the collected result of ``get_offset_ranges(incoming_df)``."""
    if len(ranges) <= _MAX_FILTER_RANGES:
        return target_df.where(in_offset_ranges(ranges))
    min_offset = min(row.first_offset for row in ranges)
    max_offset = max(row.last_offset for row in ranges)
    bounded_df = target_df.where(F.col("kafka_offset").between(min_offset, max_offset))
    joined_df = bounded_df.join(
        F.broadcast(get_offset_ranges(incoming_df)), list(TOPIC_PARTITION_KEY)
    )
    return joined_df.where("kafka_offset BETWEEN first_offset AND last_offset").select(
        *target_df.columns
    )


def in_offset_ranges(ranges: Sequence[Row]) -> Column:
    """Test whether a position is in any of the offset ``ranges``. Literal bounds let Parquet skip row groups."""
    predicates = [
        f"(kafka_topic = {text_literal(topic)} AND kafka_partition = {partition} "
        f"AND kafka_offset >= {first_offset}L AND kafka_offset <= {last_offset}L)"
        for topic, partition, first_offset, last_offset in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class PositionSet:
    """An exact set of Kafka positions, stored as a bitmap with 64 offsets per row."""

    words: MeasuredFrame

    @classmethod
    def of(cls, df: DataFrame, within: DataFrame | None = None) -> PositionSet:
        """Build the set of positions in ``df``, optionally limited to the per-partition offset ranges of ``within``.

        A table only overlaps new messages on replay, so the set is usually very small within their ranges.
        """
        positions = df.select(*POSITION_KEY)
        if within is not None:
            joined_df = lookup_join(
                positions,
                materialize(get_offset_ranges(within)),
                TOPIC_PARTITION_KEY,
                keys_from=positions,
            )
            positions = joined_df.where(
                "kafka_offset BETWEEN first_offset AND last_offset"
            )
        grouped_by_word = positions.groupBy(
            *TOPIC_PARTITION_KEY, offsets.word("kafka_offset").alias("_word")
        )
        return cls(
            materialize(
                grouped_by_word.agg(offsets.bits("kafka_offset").alias("_bits"))
            )
        )

    def mark(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` indicating whether each row's position is in the set."""
        if not self.words.rows:
            return df.withColumn(output_column, F.lit(False))
        probe_df = df.withColumn("_word", offsets.word("kafka_offset"))
        joined_df = lookup_join(
            probe_df, self.words, [*TOPIC_PARTITION_KEY, "_word"], "left"
        )
        return joined_df.select(
            *df.columns,
            offsets.is_bit_set("_bits", "kafka_offset").alias(output_column),
        )

    def exclude_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose position is not in the set."""
        return self.mark(df, "_taken").where("NOT _taken").drop("_taken")
