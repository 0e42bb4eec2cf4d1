"""Find frequent values in one pass, using a fixed-size sketch instead of a count per value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so no single task has to read them all.
_MERGE_GROUPS = 256

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total row count.
_SKETCH_ERROR_FACTOR = 3.5


def find_frequent_values(
    df: DataFrame, column: str, share: float, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find non-null values whose estimated frequency within their ``by`` group is at least ``share``.

    Returns ``by``, ``column``, ``rows_estimate`` and the exact ``all_rows``. Estimates are off by at
    most ``error * all_rows``, and ``error`` must be less than half of ``share``.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / error)
    top_k = math.ceil(1 / (share - error))
    partial_sketches = (
        df.where(F.col(column).isNotNull())
        .groupBy(*by, F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
            F.count("*").alias("seen"),
        )
    )
    # The constant grouping key prevents empty input from producing a row without a sketch.
    merged_sketches = partial_sketches.groupBy(*by, F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("seen").alias("all_rows"),
    )
    top_values = merged_sketches.selectExpr(
        *by, f"inline(approx_top_k_estimate(sketch, {top_k}))", "all_rows"
    )
    return top_values.toDF(*by, column, "rows_estimate", "all_rows").where(
        f"rows_estimate >= {share} * all_rows"
    )
