"""Audit trade history for invalid system-time periods and corrections.

Most trades have a single version. Both audits filter those out with an aggregation and sort only the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tradeloom.functions.conditions import concat_matching_names
from tradeloom.operators.bitemporal import VERSION_BUCKET_SIZE
from tradeloom.operators.deduplication import VERSION_KEY, deduplicate_by_key
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.parsing import drop_missing_ids
from tradeloom.operators.running import over_earlier_rows, running_count, running_max
from tradeloom.schemas import TOTAL, TRADE_FACTS

_OPEN_END_SENTINEL = 2**63 - 1


def find_invalid_periods(history: DataFrame) -> DataFrame:
    """Return each distinct invalid system-time period, with the reason in ``problem``.

    ``no_start`` and ``empty`` (ends at or before its start) are row-level checks. The others compare periods
    in order per ID: ``overlap`` starts before an earlier period has ended, ``gap`` after all have ended.
    """
    periods = history.filter(isnotnull("transaction_id")).select(
        *VERSION_KEY, "transaction_to"
    )
    start = unix_micros("transaction_from")
    end = coalesce(unix_micros("transaction_to"), lit(_OPEN_END_SENTINEL))
    row_problem = when(start.isNull(), "no_start").when(end <= start, "empty")
    candidates = _filter_by_id_aggregate(
        periods,
        _has_multiple_values(start)
        | _has_multiple_values(end)
        | (count(row_problem) > 0),
    ).distinct()

    well_formed_end = when(row_problem.isNull(), end)
    version_bounds = over_earlier_rows(
        candidates.groupBy(*VERSION_KEY).agg(
            F.min(well_formed_end).alias("first_end"),
            F.max(well_formed_end).alias("last_end"),
        ),
        ["transaction_id"],
        "transaction_from",
        VERSION_BUCKET_SIZE,
        covered=running_max(col("last_end")),
    )
    # When several periods share a start time, all but the shortest are flagged as overlaps.
    is_overlap = (end > col("first_end")) | (start < col("covered"))
    problem = row_problem.when(is_overlap, "overlap").when(
        start > col("covered"), "gap"
    )
    classified_periods = lookup_join(candidates, version_bounds, VERSION_KEY).select(
        *periods.columns, problem.alias("problem")
    )
    return classified_periods.filter(isnotnull("problem"))


def build_audit_trail(history: DataFrame) -> DataFrame:
    """Return the version number, changed columns and value change for each version after a trade's first."""
    fact_columns = TRADE_FACTS.names[1:]
    recorded_versions = (
        drop_missing_ids(history)
        .filter(isnotnull("transaction_from"))
        .select(*VERSION_KEY, *fact_columns)
    )
    versions = over_earlier_rows(
        deduplicate_by_key(
            _filter_by_id_aggregate(
                recorded_versions, _has_multiple_values(col("transaction_from"))
            ),
            VERSION_KEY,
        ),
        ["transaction_id"],
        "transaction_from",
        VERSION_BUCKET_SIZE,
        earlier_versions=running_count(),
        previous=running_max(struct("transaction_from", *fact_columns)),
    )
    previous = col("previous")
    change_conditions = {
        name: ~col(name).eqNullSafe(previous[name]) for name in fact_columns
    }
    return versions.filter(col("earlier_versions") > 0).select(
        "transaction_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "transaction_from",
        concat_matching_names(change_conditions).alias("changed_columns"),
        (col("trade_value") - previous["trade_value"])
        .cast(TOTAL)
        .alias("value_change"),
    )


def _has_multiple_values(column: Column) -> Column:
    return F.min(column) != F.max(column)


def _filter_by_id_aggregate(df: DataFrame, aggregate_condition: Column) -> DataFrame:
    matching_ids = (
        df.groupBy("transaction_id")
        .agg(aggregate_condition.alias("wanted"))
        .filter("wanted")
    )
    return lookup_join(df, matching_ids, ["transaction_id"], "left_semi")
