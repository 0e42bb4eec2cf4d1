"""Load DuckDB reference queries that compute each plan's expected result independently of Spark."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_VIEW_PATTERN = re.compile(
    r"\b(decoded|storable|sales|delivered_sales|latest_commits|priced)\b"
)


def load_cross_check_sql(plan_name: str) -> str:
    """Return the reference SQL for ``plan_name``, which queries views named after the snapshot's tables.

    The shared views decode the order topic, or the kiosk topic if the plan name starts with ``kiosk_``.
    """
    (path,) = _SQL_DIR.glob(f"*/{plan_name}.sql")
    statement = path.read_text()
    if not _SHARED_VIEW_PATTERN.search(statement):
        return statement
    views = (_SQL_DIR / "shared_views.sql").read_text()
    if plan_name.startswith("kiosk_"):
        views = views.replace("order_topic", "kiosk_topic")
    return f"{views}SELECT * FROM (\n{statement})"
