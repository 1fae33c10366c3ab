"""Aggregate functions that select one row per group.

Unlike ``row_number`` over a window, these use partial aggregation before the shuffle, so each task shuffles
only one row per key, even for skewed keys with millions of rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def min_row(columns: Iterable[str]) -> Column:
    """Return a group's first row as a struct, ordering by ``columns`` with nulls last."""
    fields = [
        field
        for name in columns
        for field in (isnull(name).alias(f"{name}_is_null"), col(name))
    ]
    return F.min(struct(*fields))


def max_row(columns: Iterable[str]) -> Column:
    """Return a group's last row as a struct, ordering by ``columns`` with nulls first."""
    return F.max(struct(*columns))


def get_struct_fields(struct_column: str, field_names: Iterable[str]) -> list[Column]:
    """Extract the given struct fields as separate columns."""
    return [col(f"{struct_column}.{name}") for name in field_names]
