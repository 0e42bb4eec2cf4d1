"""Fault tolerance tests: task failures and cache loss must not change results, counts or IDs."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import at, to_multiset
from tillstream.operators.joins import lookup_join
from tillstream.sources.synthetic import generate_events
from tillstream.tables.specs import QUARANTINE, RAW_EVENTS
from tillstream.workspace import materialize


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    return df.mapInArrow(emit_then_fail, df.schema)


def test_materialize_counts_each_row_once_on_task_retry(spark):
    materialized = materialize(
        fail_first_attempt(spark.range(0, 100, 1, 2)), total=F.sum("id")
    )
    assert (materialized.rows, materialized.figures, materialized.frame.count()) == (
        100,
        {"total": 4950},
        100,
    )


def test_salted_join_does_not_drop_or_duplicate_rows_on_task_retry(spark, as_if_huge):
    skewed_df = spark.range(0, 90, 1, 2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    assert to_multiset(
        lookup_join(
            fail_first_attempt(skewed_df),
            materialize(spark.range(90).toDF("key")),
            ["key"],
        )
    ) == to_multiset(skewed_df)
