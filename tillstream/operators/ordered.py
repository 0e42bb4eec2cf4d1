"""Skew-tolerant window calculations (row numbers, running totals, lag/lead) over groups of any size.

A plain window sorts each group in one task, which fails once a group holds a third of the data.
Here, large groups are range-partitioned into slices. Each slice is its own window partition, and
the contribution of the other slices is joined in as one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.metrics import coalesce_zero
from tillstream.operators.joins import equi_join
from tillstream.session import shuffle_partitions
from tillstream.workspace import MeasuredFrame, materialize

_WHOLE = "_whole"
_IS_CUT = "_is_cut"
_SLICE = "_slice"
_CARRIED = "_carried"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16

# Limits the size of the range bounds and slice summaries, the only data broadcast here.
_MAX_SLICES = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """A window calculation over the rows preceding or following the current row.

    ``over`` evaluates it within a window, ``summary`` reduces a slice to a single partial result,
    and ``combine`` merges a row's slice-local result with the carry from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the group's preceding rows; 0 for the first row."""
    return RunningAggregate(
        value,
        over=lambda column, window: coalesce_zero(
            F.sum(column).over(_preceding_frame(window))
        ),
        summary=lambda column, _: F.sum(column),
        combine=lambda local_sum, carry: local_sum + coalesce_zero(carry),
    )


def count_before() -> RunningAggregate:
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the group's preceding rows; null for the first row."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summary=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def lag_struct(*columns: str) -> RunningAggregate:
    """Build a struct of ``columns`` from the previous row; null for the first row."""
    return RunningAggregate(
        F.struct(*columns),
        lambda column, window: F.lag(column).over(window),
        F.max_by,
        F.coalesce,
    )


def lead_struct(*columns: str) -> RunningAggregate:
    """Build a struct of ``columns`` from the next row; null for the last row."""
    return RunningAggregate(
        F.struct(*columns),
        lambda column, window: F.lead(column).over(window),
        F.min_by,
        F.coalesce,
    )


@dataclass(frozen=True)
class SortedGroups:
    """Rows grouped by ``keys`` and sorted ascending by the ``order`` columns, which must have no ties.

    For example, to number each order's events from 0 and get the previous status::

        timelines = SortedGroups.of(events, ["order_id"], ["event_time", "event_id"])
        timelines.scan(row_index=count_before(), previous=lag_struct("status")).rows
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        source: DataFrame | MeasuredFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> SortedGroups:
        """Split large groups into slices. ``source`` is read more than once but shuffled only once."""
        df, row_count = (
            (source.frame, source.rows)
            if isinstance(source, MeasuredFrame)
            else (source, source.count())
        )
        sort_key = f"struct({', '.join(order)})"
        bounds = _sample_range_bounds(
            df.selectExpr(*keys, f"{sort_key} AS place"), row_count, keys
        )
        if not bounds.rows:
            return cls.of_small(df, keys, order)

        sliced_df = equi_join(
            df, F.broadcast(bounds.frame), keys, "left", nulls_match=True
        )
        sliced_df = sliced_df.selectExpr(
            "*", f"_cuts IS NOT NULL AS {_IS_CUT}", f"0 AS {_SLICE}"
        )
        # Binary search over the group's range bounds, one projection per step.
        for step in (
            2**power for power in reversed(range(bounds.figures["most"].bit_length()))
        ):
            reached_bound = f"get(_cuts, {_SLICE} + {step - 1}) <= {sort_key}"
            sliced_df = sliced_df.withColumn(
                _SLICE, F.expr(f"{_SLICE} + IF({reached_bound}, {step}, 0)")
            )
        return cls(sliced_df.drop("_cuts"), tuple(keys), tuple(order))

    @classmethod
    def of_small(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SortedGroups:
        """Create groups without slicing, for when each group is known to fit in one task."""
        return cls(df, tuple(keys), tuple(order))

    @classmethod
    def whole(cls, df: DataFrame, order: Sequence[str]) -> SortedGroups:
        """Treat all of ``df`` as a single sorted group."""
        return cls.of(materialize(df.withColumn(_WHOLE, F.lit(True))), [_WHOLE], order)

    def scan(self, **aggregates: RunningAggregate) -> SortedGroups:
        """Add a column for each running aggregate."""
        slice_keys = [_IS_CUT, _SLICE] if self._is_sliced else []
        slice_window = Window.partitionBy(*self.keys, *slice_keys).orderBy(*self.order)
        partial_df = self.sliced.withColumns(
            {
                name: agg.over(agg.value, slice_window)
                for name, agg in aggregates.items()
            }
        )
        if not slice_keys:
            return replace(self, sliced=partial_df)

        joined_df = equi_join(
            partial_df,
            F.broadcast(self._carries(aggregates)),
            [*self.keys, _SLICE],
            "left",
            nulls_match=True,
        )
        combined = {
            name: agg.combine(F.col(name), F.col(_CARRIED)[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=joined_df.withColumns(combined).drop(_CARRIED))

    def where(self, condition: Column) -> SortedGroups:
        """Filter rows. A subsequent ``scan`` sees only the matching rows and needs no extra shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_WHOLE, _IS_CUT, _SLICE)

    def with_slice_number(self, name: str) -> DataFrame:
        """Return the rows with their zero-based slice index within the group in column ``name``."""
        return replace(
            self,
            sliced=self.sliced.withColumn(
                name, F.expr(_SLICE if self._is_sliced else "0")
            ),
        ).rows

    @property
    def _is_sliced(self) -> bool:
        return _SLICE in self.sliced.columns

    def _carries(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice of a split group, compute the other slices' contribution to each aggregate."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.sliced.where(_IS_CUT)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    agg.summary(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry = F.struct(
            *(
                agg.over(F.col(name), group_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return summaries.select(*self.keys, _SLICE, carry.alias(_CARRIED))


def _sample_range_bounds(
    sort_keys_df: DataFrame, row_count: int, keys: Sequence[str]
) -> MeasuredFrame:
    """Pick evenly spaced bounds for each large group from a random sample, like a range partitioner.

    The bounds only affect how work is distributed, not the result. They are materialized so that
    every stage and retry sees the same values.
    """
    num_slices = min(
        _SLICES_PER_TASK * shuffle_partitions(sort_keys_df.sparkSession), _MAX_SLICES
    )
    sample_df = sort_keys_df.sample(
        fraction=min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )
    bounds_sql = f"filter(sort_array(collect_list(place)), (_, at) -> (at + 1) % {_SAMPLES_PER_SLICE} = 0) AS _cuts"
    bounds = sample_df.groupBy(*keys).agg(F.expr(bounds_sql)).where("size(_cuts) > 0")
    return materialize(bounds, most=F.max(F.size("_cuts")))
