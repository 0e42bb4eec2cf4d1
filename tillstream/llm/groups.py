"""Group duplicates into connected components and apply deduplication decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import row_key
from tillstream.operators.components import find_connected_components
from tillstream.workspace import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every linked node, including roots, using the large-star/small-star algorithm."""
    components = find_connected_components(edges)
    return components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected by ``decisions`` and keep one copy of each duplicate row.

    ``decisions`` has one ``row_key`` and ``kept`` entry per row. Only rejected or duplicated keys are
    joined to the corpus, so the texts are not shuffled as long as that set is small.
    """
    decisions_by_key = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("repeats")
    )
    affected_keys = materialize_to_parquet(
        decisions_by_key.where("NOT kept OR repeats > 1").drop("repeats"),
        repeated=F.count_if("kept"),
    )
    keyed = docs.select(F.struct("*").alias("row"), row_key())
    deduplicated = keyed.join(affected_keys.for_join("row_key"), "row_key", "left_anti")
    if affected_keys.figures["repeated"]:
        duplicates = keyed.join(affected_keys.for_join(), "row_key").where("kept")
        deduplicated = deduplicated.unionByName(
            duplicates.groupBy("row_key").agg(F.any_value("row").alias("row"))
        )
    return deduplicated.select("row.*")
