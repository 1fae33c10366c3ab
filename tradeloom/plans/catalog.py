"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans import (
    anomalies,
    daily_tables,
    dimensions,
    history,
    ingest,
    monitoring,
    performance,
    quality,
    reports,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingest,
    dimensions,
    quality,
    daily_tables,
    reports,
    performance,
    anomalies,
    history,
    streams,
    monitoring,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }
