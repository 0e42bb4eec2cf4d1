"""Helpers for Parquet files that are not laid out for parallel reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.files import HadoopFileSystem

# Below this many bytes of Parquet, task overhead outweighs the cost of processing the rows.
_MIN_BYTES_PER_TASK = 512 * 1024


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source ``path`` is a single file with too few row groups to use the available cores."""
    spark = df.sparkSession
    fs = HadoopFileSystem(spark, path)
    if not fs.is_file(path):
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, fs.size(path) // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * fs.row_groups(path)
        else df
    )
