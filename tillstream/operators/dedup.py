"""Deduplicate events on the event tables' two unique keys: event id and Kafka position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import equi_join, lookup_join, prefilter_by_keys
from tillstream.operators.positions import PositionSet
from tillstream.schemas import POSITION_KEY
from tillstream.workspace import MeasuredFrame, materialize, compute_stats


def lowest_position(rows: DataFrame, key: Sequence[str] = ("event_id",)) -> DataFrame:
    """Return the row with the lowest Kafka position for each key.

    Partial aggregation leaves one row per key in each task before the shuffle, regardless of how
    many duplicates an event has.
    """
    value_columns = [
        name
        for name in dict.fromkeys([*POSITION_KEY, *rows.columns])
        if name not in key
    ]
    if not value_columns:
        return rows.distinct()
    first_df = rows.groupBy(*key).agg(F.min(F.struct(*value_columns)).alias("_first"))
    return first_df.select(
        *(name if name in key else f"_first.{name}" for name in rows.columns)
    )


def deduplicate_new_rows(
    rows: DataFrame,
    target_df: DataFrame,
    key: Sequence[str] = ("event_id",),
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to insert into ``target_df`` so that ``key`` and Kafka position each stay unique.

    Rows at existing positions are dropped before picking the lowest position per key, so a skipped
    duplicate never masks a later valid row. ``rows`` is read more than once, but fully shuffled at most once.

    The target is usually much larger than the new rows. Only its key columns are read, and they are
    not shuffled unless there are millions of new rows. If ``stored_keys`` is given, keys are checked
    against it and only positions are checked against ``target_df``.
    """
    stored_keys = target_df if stored_keys is None else stored_keys
    incoming_keys = compute_stats(rows.select(*dict.fromkeys([*key, *POSITION_KEY])))
    if incoming_keys.small:
        deduplicated_df = lowest_position(
            _drop_conflicting_rows(rows, target_df, incoming_keys, POSITION_KEY), key
        )
        return _drop_conflicting_rows(deduplicated_df, stored_keys, incoming_keys, key)

    candidates = PositionSet.of(target_df, within=rows).exclude_from(rows)
    return _get_first_row_per_new_key(
        candidates, prefilter_by_keys(stored_keys.select(*key), incoming_keys, key), key
    )


def exclude_stored_rows(
    rows: DataFrame, positions: DataFrame, stored_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows matching ``positions`` or ``stored_keys``. Unlike ``deduplicate_new_rows``, keep input duplicates."""
    existing_keys = materialize(
        prefilter_by_keys(
            stored_keys.select(*key), compute_stats(rows.select(*key)), key
        ).distinct()
    )
    return lookup_join(
        PositionSet.of(positions).exclude_from(rows),
        existing_keys,
        key,
        "left_anti",
        keys_from=rows,
    )


def _get_first_row_per_new_key(
    rows: DataFrame, stored_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest Kafka position for each key not in ``stored_keys``.

    Most events are new and unique, so only the keys are shuffled to find duplicate or existing ones.
    If those keys are small enough to broadcast, rows with any other key avoid a shuffle.
    """
    all_keys = rows.selectExpr(*key, "false AS _old").union(
        stored_keys.dropna().selectExpr(*key, "true AS _old")
    )
    key_counts = all_keys.groupBy(*key).agg(
        F.expr("count_if(NOT _old) AS _copies"), F.expr("bool_or(_old) AS _stored")
    )
    conflicts = materialize(
        key_counts.where("_copies > 1 OR (_copies = 1 AND _stored)").drop("_copies")
    )
    if not conflicts.small:
        # The aggregate output is already partitioned and sorted by key, as a sort-merge join requires.
        existing_keys = conflicts.frame.where("_stored").select(*key).hint("merge")
        return lowest_position(rows, key).join(existing_keys, [*key], "left_anti")

    duplicate_keys = F.broadcast(conflicts.frame.where("NOT _stored").select(*key))
    unique_df = equi_join(
        rows, conflicts.for_join(*key), key, "left_anti", nulls_match=True
    )
    return unique_df.unionByName(
        lowest_position(
            equi_join(rows, duplicate_keys, key, "left_semi", nulls_match=True), key
        )
    )


def _drop_conflicting_rows(
    rows: DataFrame,
    target_df: DataFrame,
    incoming_keys: MeasuredFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Drop rows whose values for ``columns`` already exist in ``target_df``.

    Target keys are unique, so conflicts cannot outnumber the small ``incoming_keys`` and can also be broadcast.
    """
    conflicts = target_df.select(*columns).join(
        incoming_keys.for_join(*columns), list(columns), "left_semi"
    )
    return rows.join(F.broadcast(conflicts), list(columns), "left_anti")
