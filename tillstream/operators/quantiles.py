"""Compute exact percentiles per group without sorting or collecting entire groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import SortedGroups, sum_before
from tillstream.workspace import materialize

# Each bucket has a relative width of about 0.1%, so all 64-bit integers fit in 90,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1024

# Buckets can be skewed. Above this row count, a bucket is sorted across multiple tasks.
_ROWS_FOR_ONE_TASK = 20_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``row_count``, the named percentiles and a count for each condition in ``counts``, per group.

    ``value`` must be a non-null numeric column. Percentile p is the value at ascending rank ceil(p * n / 100).

    ``df`` is read twice. A fine-grained histogram locates the bucket containing each target rank,
    and only the distinct values in those buckets are then sorted.
    """
    counts = counts or {}
    bucketed_df = df.withColumn("_band", _band(F.col(value)))
    target_buckets = materialize(
        _find_percentile_buckets(
            _build_histogram(bucketed_df, keys, counts), percentiles
        ),
        fullest=F.max("_in_band"),
    )

    bucket_keys = [*keys, "_band"]
    candidates = lookup_join(
        bucketed_df.select(*bucket_keys, value),
        target_buckets,
        bucket_keys,
        nulls_match=True,
        keys_from=bucketed_df,
    )
    value_counts = candidates.groupBy(*candidates.columns).count()
    if (target_buckets.figures["fullest"] or 0) > _ROWS_FOR_ONE_TASK:
        sorted_groups = SortedGroups.of(materialize(value_counts), bucket_keys, [value])
    else:
        sorted_groups = SortedGroups.of_small(value_counts, bucket_keys, [value])

    ranked_df = sorted_groups.scan(_lower=sum_before(F.col("count"))).rows
    percentile_exprs = [
        F.max(F.when(F.col("_lower") < F.col(name), F.col(value))).alias(name)
        for name in percentiles
    ]
    return (
        ranked_df.groupBy(*keys, "row_count", *counts)
        .agg(*percentile_exprs)
        .select(*keys, "row_count", *percentiles, *counts)
    )


def _band(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    magnitude = F.floor(F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT)
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def _build_histogram(
    bucketed_df: DataFrame, keys: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Count the rows in and below each bucket of a group, and add the group totals."""
    bucket_counts = bucketed_df.groupBy(*keys, "_band").agg(
        F.count("*").alias("_in_band"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    group_window = Window.partitionBy(*keys)
    return bucket_counts.withColumns(
        {
            "row_count": F.sum("_in_band").over(group_window),
            "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
            - F.col("_in_band"),
            **{name: F.sum(name).over(group_window) for name in counts},
        }
    )


def _find_percentile_buckets(
    histogram: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the buckets containing a percentile. Each percentile's column holds its rank within the bucket."""
    ranks = {}
    for name, percent in percentiles.items():
        rank = F.expr(f"({percent} * row_count + 99) DIV 100 - _below")
        ranks[name] = F.when(rank.between(1, F.col("_in_band")), rank)
    return (
        histogram.withColumns(ranks)
        .where(F.coalesce(*percentiles).isNotNull())
        .drop("_below")
    )
