"""Order status expressions. Matching is exact, so ``PAID`` and ``paid `` do not count as payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order line statuses, in lifecycle order.
STATUSES = ("created", "paid", "shipped", "delivered", "cancelled")


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def stage() -> Column:
    """Return the status's 1-based lifecycle rank, or 0 if unknown. Used as a tiebreaker for equal timestamps."""
    branches = " ".join(
        f"WHEN '{status}' THEN {rank}" for rank, status in enumerate(STATUSES, 1)
    )
    return F.expr(f"CASE status {branches} ELSE 0 END")


def first_time(*statuses: str) -> Column:
    """Aggregate to the earliest event time among rows with any of the given statuses."""
    return F.min(F.when(has_status(*statuses), F.col("event_time")))


def last_time(status: str) -> Column:
    """Aggregate to the latest event time among rows with the given status."""
    return F.max(F.when(has_status(status), F.col("event_time")))
