"""Null-safe predicate helpers that treat null as false."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, isnotnull, lit, when


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be safely negated or stored as a flag."""
    return coalesce(condition, lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
