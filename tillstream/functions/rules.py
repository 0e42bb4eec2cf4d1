"""Validation rules for decoded events. There are three checks, which intentionally differ.

* **Storable**: the event satisfies the event tables' constraints.
* **Loggable**: the event passes the event log job's filter. It is not necessarily storable.
* **Sale**: the mart counts the event. Unit price is not checked, so it may be neither storable nor loggable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import REQUIRED_FIELDS

# The value ranges that the event tables enforce.
RANGE_CONSTRAINTS = {"quantity": "> 0", "unit_price": ">= 0", "line_total": ">= 0"}

_IS_UUID = "octet_length(event_id) = 36 AND event_id RLIKE '^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"


def _range_predicate(*fields: str) -> str:
    return " AND ".join(f"{field} {RANGE_CONSTRAINTS[field]}" for field in fields)


# Event table rules as SQL predicates. As in a CHECK constraint, false is a violation but null is not.
TABLE_RULES = {
    **{f"{field}_not_null": f"{field} IS NOT NULL" for field in REQUIRED_FIELDS},
    "event_id_uuid": _IS_UUID,
    "quantity_positive": _range_predicate("quantity"),
    "unit_price_not_negative": _range_predicate("unit_price"),
    "line_total_not_negative": _range_predicate("line_total"),
}

SALE_FIELDS = ("event_id", "quantity", "line_total", "status", "event_time")


def passes_table_rules() -> Column:
    """Check whether the event satisfies every table rule. The result is never null."""
    return F.expr(" AND ".join(TABLE_RULES.values()))


def passes_event_log_filter() -> Column:
    return F.expr(f"event_id IS NOT NULL AND {_range_predicate(*RANGE_CONSTRAINTS)}")


def passes_sales_filter(status: str = "paid") -> Column:
    return F.expr(
        f"event_id IS NOT NULL AND {_range_predicate('quantity', 'line_total')}"
    ) & (F.col("status") == status)


def is_sale(status: str = "paid") -> Column:
    """Check whether the event passes the sales filter and has the event time required for windowing."""
    return passes_sales_filter(status) & F.col("event_time").isNotNull()


def violated_rules() -> Column:
    """Return the names of all table rules that the event violates."""
    case_exprs = ", ".join(
        f"CASE WHEN NOT ({condition}) THEN '{name}' END"
        for name, condition in TABLE_RULES.items()
    )
    return F.expr(f"array_compact(array({case_exprs}))")


def first_validation_error(keys_col: str) -> Column:
    """Return ``struct(reason, field_name)`` for a message's most basic validation error, or null if it is valid.

    ``keys_col`` names the column that holds the payload's top-level keys. It distinguishes a missing
    key from an unparseable value, since both decode to null.
    """
    checks = [
        (f"{keys_col} IS NULL", "not_object", "NULL"),
        *(
            (f"NOT array_contains({keys_col}, '{field}')", "missing_key", f"'{field}'")
            for field in REQUIRED_FIELDS
        ),
        *((f"{field} IS NULL", "bad_value", f"'{field}'") for field in REQUIRED_FIELDS),
        (f"NOT ({_IS_UUID})", "bad_event_id", "'event_id'"),
        *(
            (f"NOT ({_range_predicate(field)})", "out_of_range", f"'{field}'")
            for field in RANGE_CONSTRAINTS
        ),
    ]
    branches = " ".join(
        f"WHEN {condition} THEN named_struct('reason', '{reason}', 'field_name', {field})"
        for condition, reason, field in checks
    )
    return F.expr(f"CASE {branches} END")
