"""Pad report input so that empty groups appear as rows of zeros."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pad_with_null_rows(
    df: DataFrame, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Append one row for each of a small set of ``values`` of ``column``, with nulls in all other columns.

    Aggregates ignore nulls, so grouping by ``column`` then yields every value without affecting any metric.
    """
    placeholders = df.sparkSession.tvf.explode(F.lit(list(values))).toDF(column)
    return df.unionByName(placeholders, allowMissingColumns=True)
