"""Utilities for materializing intermediate results and collecting their size statistics.

Data that must survive executor loss is written to the shared directory set by ``spark.checkpoint.dir``.
Statistics are collected during materialization, so downstream joins can decide whether to broadcast
based on the actual data size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tillstream.files import HadoopFileSystem
from tillstream.session import fits_broadcast, is_local


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.gettempdir()
        checkpoint_dir = HadoopFileSystem(spark, temp_dir).make_temporary_folder(
            temp_dir, "tillstream"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_run_folder(spark: SparkSession) -> str:
    """Create a checkpoint subdirectory for output that is needed until the application ends."""
    checkpoint_dir = shared_folder(spark)
    return HadoopFileSystem(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, "tillstream"
    )


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with its row count (``rows``), ``size`` in bytes and any additional metrics (``figures``)."""

    frame: DataFrame
    rows: int
    size: int
    figures: Mapping[str, Any]

    @property
    def small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return fits_broadcast(self.frame.sparkSession, self.size)

    def for_join(self, *columns: str) -> DataFrame:
        """Select the given columns (all by default), adding a broadcast hint if the measured size allows it."""
        df = self.frame.select(*columns) if columns else self.frame
        return F.broadcast(df) if self.small else df


def compute_stats(frame: DataFrame, **figures: Column) -> MeasuredFrame:
    """Compute the row count and size of a DataFrame that is cheap to re-read, such as a stored or cached one.

    ``figures`` are additional aggregates over all rows, computed in the same pass.
    """
    return _build_measured_frame(
        frame, frame.agg(*_build_stats_aggregates(frame, figures)).first().asDict()
    )


def materialize(frame: DataFrame, **figures: Column) -> MeasuredFrame:
    """Checkpoint ``frame`` to truncate its lineage, collecting statistics in the same pass."""
    shared_folder(frame.sparkSession)
    observation = Observation()
    checkpointed_df = frame.observe(
        observation, *_build_stats_aggregates(frame, figures)
    ).checkpoint()
    return _build_measured_frame(checkpointed_df, observation.get)


def materialize_to_parquet(frame: DataFrame, **figures: Column) -> MeasuredFrame:
    """Like ``materialize``, but write to Parquet. Loops must use this for one result in every iteration.

    A checkpoint inherits its plan's size estimate, and each join multiplies estimates. After a dozen
    iterations the estimate has millions of digits and query planning hangs. Reading back from files
    resets the estimate to their actual size.
    """
    spark = frame.sparkSession
    observation = Observation()
    output_path = f"{create_run_folder(spark)}/rows"
    frame.observe(observation, *_build_stats_aggregates(frame, figures)).write.parquet(
        output_path
    )
    return _build_measured_frame(
        spark.read.schema(frame.schema).parquet(output_path), observation.get
    )


@contextmanager
def cached(frame: DataFrame, **figures: Column) -> Iterator[MeasuredFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield compute_stats(frame, **figures)
    finally:
        frame.unpersist()


def _build_stats_aggregates(
    frame: DataFrame, figures: Mapping[str, Column]
) -> list[Column]:
    row_size_sql = " + ".join(
        _build_byte_size_sql(f"`{field.name}`", field.dataType)
        for field in frame.schema
    )
    return [
        F.expr("count(1) AS _rows"),
        F.expr(f"coalesce(sum(8L + {row_size_sql}), 0) AS _size"),
        *(agg_expr.alias(name) for name, agg_expr in figures.items()),
    ]


def _build_measured_frame(frame: DataFrame, stats: Mapping[str, Any]) -> MeasuredFrame:
    metrics = dict(stats)
    return MeasuredFrame(frame, metrics.pop("_rows"), metrics.pop("_size"), metrics)


def _build_byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _build_byte_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _build_byte_size_sql("element", data_type.elementType)
        return f"16 + coalesce(aggregate({value_sql}, 0L, (so_far, element) -> so_far + {element_size_sql}), 0)"
    if isinstance(data_type, (MapType, VariantType)):
        raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}")
    return (
        "24" if isinstance(data_type, DecimalType) and data_type.precision > 18 else "8"
    )
