"""Parallel conflict resolution equivalent to sequential inserts under two unique keys.

When each key value occurs at most twice, a row conflicts with at most two others, so conflicts form
chains. Following a chain towards earlier rows ends at a row that is kept; from there, rows alternate
between skipped and kept. A row is therefore skipped if and only if it has such a path of odd length.
Pointer doubling computes path parity in a logarithmic number of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.workspace import materialize, materialize_to_parquet


def resolve_insert_conflicts(
    df: DataFrame,
    keys: tuple[Sequence[str], Sequence[str]],
    order: Sequence[str],
    verify: bool = True,
) -> DataFrame:
    """Add a ``kept`` column that is false if an earlier kept row shares either of the two ``keys``.

    The ``order`` columns must uniquely identify a row. Raises ``ValueError`` if a key value occurs more than twice.
    Validating the second key costs an extra shuffle; pass ``verify=False`` to skip it for known-valid input.
    """
    first_key, second_key = keys
    paired = materialize(
        _with_first_key_conflict(df, first_key, second_key, order),
        crowded=F.expr("bool_or(_nth > 2)"),
    )
    if paired.figures["crowded"] or (
        verify and not df.groupBy(*second_key).count().where("count > 2").isEmpty()
    ):
        raise ValueError("Some rows are the third or later with their key")

    # Most conflicts are duplicate events that match on both keys. They conflict with no other row,
    # so they are resolved after the first shuffle and excluded from the second.
    duplicates = paired.frame.where("_twin").select(
        *df.columns, F.isnull("_first_rival").alias("kept")
    )
    chains = _resolve_conflict_chains(
        paired.frame.where("NOT _twin"), second_key, order
    )
    return duplicates.union(chains.select(*duplicates.columns))


def _with_first_key_conflict(
    df: DataFrame,
    first_key: Sequence[str],
    second_key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add a row id (``_place``), the id of the previous row with the same first key, and a both-keys duplicate flag.

    Ids are assigned after the shuffle by the task that pairs the rows. A task retry may produce
    different ids, but they remain internally consistent.
    """
    with_ids = df.repartition(*first_key).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    window = Window.partitionBy(*first_key).orderBy(*order)
    second_key_col = F.struct(*second_key)
    other_second_key = F.coalesce(
        F.lag(second_key_col).over(window), F.lead(second_key_col).over(window)
    )
    return with_ids.withColumns(
        {
            "_twin": second_key_col.eqNullSafe(other_second_key),
            "_first_rival": F.lag("_place").over(window),
            "_nth": F.row_number().over(window),
        }
    )


def _resolve_conflict_chains(
    df: DataFrame, second_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Link each row to earlier rows that conflict on either key, and add the ``kept`` flag."""
    second_key_conflict = F.lag("_place").over(
        Window.partitionBy(*second_key).orderBy(*order)
    )
    chained = materialize(df.withColumn("_second_rival", second_key_conflict)).frame

    conflict_id = F.explode(F.array_compact(F.array("_first_rival", "_second_rival")))
    skipped = materialize(
        _find_odd_depth_nodes(
            chained.select("_place", conflict_id.alias("target"))
        ).withColumn("kept", F.lit(False))
    )
    return chained.join(skipped.for_join(), "_place", "left").fillna({"kept": True})


def _find_odd_depth_nodes(edges: DataFrame) -> DataFrame:
    """Return the ids of rows with an odd-length path along ``target`` edges to the end of a chain.

    Each iteration extends every ``open`` path by the path from its target (pointer doubling).
    """
    paths = edges.selectExpr("*", "true AS odd", "true AS open")
    while True:
        state = materialize_to_parquet(paths, open=F.count_if("open"))
        paths = state.frame
        if not state.figures["open"]:
            return paths.where("odd").select("_place").distinct()
        # Join only open paths: completed ones all point to the end of their chain and would skew the join.
        next_paths = paths.toDF("target", "next_target", "next_odd", "next_open")
        doubled = (
            paths.where("open")
            .join(next_paths, "target", "left")
            .selectExpr(
                "_place",
                "coalesce(next_target, target) AS target",
                "odd != coalesce(next_odd, false) AS odd",
                "coalesce(next_open, false) AS open",
            )
        )
        paths = paths.where("NOT open").union(doubled)
