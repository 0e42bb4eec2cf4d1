"""Discover plans and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = ("loading", "live", "upkeep", "monitoring", "analytics", "predictions", "steps")


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(plan: Plan) -> str:
    """Return the first line of the plan's docstring."""
    return inspect.getdoc(plan).partition("\n")[0]
