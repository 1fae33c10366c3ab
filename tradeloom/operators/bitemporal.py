"""Bitemporal history: valid time (when a fact was true) and system time (when it was on record).

The valid period is ``valid_from`` to ``valid_to`` and the system period is ``transaction_from`` to
``transaction_to``. Both are start-inclusive and end-exclusive, and a null end means open-ended. A change log has
``change_id``, ``change_type`` and ``recorded_at``, followed by the full after-image of the row.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tradeloom.functions.dates import midnight
from tradeloom.functions.rows import get_struct_fields, max_row
from tradeloom.operators.joins import lookup_join, semi_join
from tradeloom.operators.running import over_later_rows, running_min
from tradeloom.schemas import SYSTEM_PERIOD, TIMESTAMP
from tradeloom.scratch import materialize

CHANGE_TYPES = ("insert", "update", "delete")

# Sort each ID's versions in one-minute buckets so that a skewed key does not have to fit in a single task.
VERSION_BUCKET_SIZE = timedelta(minutes=1)


def is_valid_at(instant: datetime) -> Column:
    """Return whether a row's valid period contains ``instant``. False if the period's start is null."""
    return _period_contains("valid_from", "valid_to", instant)


def is_known_at(instant: datetime) -> Column:
    """Return whether a row's system period contains ``instant``. False if the period's start is null."""
    return _period_contains("transaction_from", "transaction_to", instant)


def current(history: DataFrame) -> DataFrame:
    """Return the versions that have been neither superseded nor deleted."""
    return history.filter(isnull("transaction_to"))


def valid_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Return the versions in effect as of ``instant`` in valid time."""
    return history.filter(is_valid_at(instant))


def known_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Return the versions that were current as of ``instant`` in system time."""
    return history.filter(is_known_at(instant))


def snapshots_as_of(history: DataFrame, instants: Sequence[datetime]) -> DataFrame:
    """Compute :func:`known_as_of` for several timestamps in one scan. ``run_at`` identifies each snapshot."""
    snapshot_times = array(
        *(when(is_known_at(instant), lit(instant)) for instant in instants)
    )
    return history.withColumn("run_at", explode(snapshot_times)).filter(
        isnotnull("run_at")
    )


def changed_between(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the versions opened or closed in the system-time interval ``(start, end]``."""
    opened, closed = (
        (col(boundary) > start) & (col(boundary) <= end) for boundary in SYSTEM_PERIOD
    )
    return history.filter(opened | closed)


def with_valid_period(
    df: DataFrame, start_date_col: str, end_date_col: str
) -> DataFrame:
    """Add a valid period covering the UTC days from ``start_date_col`` to ``end_date_col``, inclusive."""
    return df.withColumns(
        {
            "valid_from": midnight(start_date_col),
            "valid_to": midnight(date_add(end_date_col, 1)),
        }
    )


def with_system_period(df: DataFrame, recorded_at: Column | datetime) -> DataFrame:
    """Add an open-ended system period starting at ``recorded_at``, never at the job's processing time."""
    period = {
        "transaction_from": lit(recorded_at),
        "transaction_to": lit(None).cast(TIMESTAMP),
    }
    return df.withColumns(period)


def build_insert_versions(changes: DataFrame) -> DataFrame:
    """Build a version for each distinct insert. ``valid_from`` falls back to the trade time, then ``recorded_at``."""
    inserts = changes.filter(col("change_type") == "insert").distinct()
    valid_from = coalesce("valid_from", "transaction_date", "recorded_at")
    versions = with_system_period(
        inserts.withColumn("valid_from", valid_from), col("recorded_at")
    )
    return versions.drop("change_type", "recorded_at")


def apply_changes(
    history: DataFrame, changes: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Close superseded versions and add a version for each insert and update.

    Among changes with the same key and timestamp, the highest ``change_id`` wins. It is ignored as a replay if
    a stored version starts at that timestamp. A new version ends where the key's next version or change starts,
    so late-arriving changes are inserted in order. Stored versions are never reopened or extended.
    """
    changes = changes.filter(col("change_type").isin(*CHANGE_TYPES))
    timeline = materialize(
        _build_timeline(history, changes, key, takes_effect=~col("stored")), "timeline"
    )
    return _close_and_insert_versions(history, changes, timeline, key)


def apply_updates(
    history: DataFrame, changes: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Apply only the updates in a change log: close the old version and open the new one."""
    return apply_changes(history, changes.filter(col("change_type") == "update"), key)


def apply_deletions(
    history: DataFrame, changes: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Close each version at the first deletion of its key after its start, unless it ended earlier."""
    deletions = changes.filter(col("change_type") == "delete")
    timeline = materialize(
        _build_timeline(history, deletions, key, takes_effect=col("changed")),
        "timeline",
    )
    return _close_superseded(history, timeline, key)


def _period_contains(start_col: str, end_col: str, instant: datetime) -> Column:
    return (
        isnotnull(start_col)
        & (col(start_col) <= instant)
        & (isnull(end_col) | (col(end_col) > instant))
    )


def _build_timeline(
    history: DataFrame, changes: DataFrame, key: str, takes_effect: Column
) -> DataFrame:
    """Build one row per changed key and version or change timestamp, with ``next_start`` and ``next_change``.

    Sorting these timestamps avoids a many-to-many join of versions and changes. Once materialized, the
    timeline of a small change log can be broadcast, which avoids shuffling a large history.
    """
    events = (
        semi_join(history, changes.select(key))
        .select(key, "transaction_from", lit(False).alias("is_change"))
        .union(changes.select(key, "recorded_at", lit(True)))
        .filter(isnotnull(key))
        .groupBy(key, "transaction_from")
        .agg(
            bool_or(~col("is_change")).alias("stored"),
            bool_or("is_change").alias("changed"),
        )
    )
    instant = col("transaction_from")
    return over_later_rows(
        events,
        [key],
        "transaction_from",
        VERSION_BUCKET_SIZE,
        next_start=running_min(instant),
        next_change=running_min(when(takes_effect, instant)),
    )


def _close_and_insert_versions(
    history: DataFrame, changes: DataFrame, timeline: DataFrame, key: str
) -> DataFrame:
    value_columns = [
        name for name in history.columns if name not in (key, *SYSTEM_PERIOD)
    ]
    change_fields = ["change_id", "change_type", *value_columns]
    deduped_changes = changes.groupBy(
        key, col("recorded_at").alias("transaction_from")
    ).agg(max_row(change_fields).alias("change"))
    new_versions = lookup_join(
        timeline.filter(~col("stored")), deduped_changes, [key, "transaction_from"]
    ).select(
        key,
        "transaction_from",
        col("next_start").alias("transaction_to"),
        *get_struct_fields("change", change_fields)
    )
    new_versions = new_versions.filter(col("change_type") != "delete").select(
        *history.columns
    )
    return _close_superseded(history, timeline, key).union(new_versions)


def _close_superseded(history: DataFrame, timeline: DataFrame, key: str) -> DataFrame:
    superseded = timeline.filter(col("stored") & isnotnull("next_change"))
    return (
        lookup_join(history, superseded, [key, "transaction_from"])
        .withColumn("transaction_to", least("transaction_to", "next_change"))
        .select(*history.columns)
    )
