"""Time-based train/test split for evaluating models on unseen events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import utc


def cutoff_before_last_load(
    events: DataFrame, load_time_col: str, holdout: timedelta = timedelta(days=7)
) -> Column:
    """Return the last load time minus ``holdout``, as a constant to allow predicate pushdown."""
    last_load = events.agg(F.unix_micros(F.max(load_time_col))).first()[0]
    return utc.add_duration(utc.timestamp_literal(last_load), -holdout)
