"""Data quality checks on raw string trade fields, run before type casting masks invalid values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    count_if,
    flatten,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tradeloom.functions.conditions import concat_matching_names
from tradeloom.functions.text import is_blank, is_uuid, parse_amount, parse_time
from tradeloom.operators.joins import lookup_join
from tradeloom.scratch import materialize

TRADE_SIDES = ("buy", "sell")


@dataclass(frozen=True)
class ColumnExistsCheck:
    """Check that a column exists."""

    column: str
    name: str = "exists"


@dataclass(frozen=True)
class UniquenessCheck:
    """Check that a column has no duplicates. Every row with a duplicated value fails."""

    column: str
    name: str = "unique"


@dataclass(frozen=True)
class ValueCheck:
    """Check that every non-null value satisfies a predicate."""

    column: str
    name: str
    holds: Callable[[Column], Column]

    def fails(self) -> Column:
        """Return a boolean column that is true for rows that fail the check."""
        value = F.col(self.column)
        return value.isNotNull() & ~self.holds(value)


Check = ColumnExistsCheck | UniquenessCheck | ValueCheck

_ID_CHECK = ValueCheck("transaction_id", "uuid", is_uuid)
_TIME_CHECK = ValueCheck(
    "transaction_date", "datetime", lambda col: parse_time(col).isNotNull()
)
_VALUE_CHECK = ValueCheck(
    "trade_value", "decimal", lambda col: parse_amount(col).isNotNull()
)
_SIDE_CHECK = ValueCheck("trade_type", "in_set", lambda col: col.isin(*TRADE_SIDES))

TRADE_SUITE: tuple[Check, ...] = (
    ColumnExistsCheck("transaction_id"),
    ColumnExistsCheck("transaction_date"),
    ColumnExistsCheck("security_id"),
    ColumnExistsCheck("trade_value"),
    _ID_CHECK,
    _TIME_CHECK,
    _VALUE_CHECK,
    UniquenessCheck("transaction_id"),
    _SIDE_CHECK,
)


def run_suite(
    df: DataFrame, suite: Sequence[Check] = TRADE_SUITE, by: Sequence[str] = ()
) -> DataFrame:
    """Report the checked and failed value counts for each check, and whether the whole suite passed.

    Every check runs even if others fail, and checks on a missing column fail without raising. All checks
    except ``UniquenessCheck`` share a single aggregation. With ``by``, results are reported per group,
    but uniqueness is still checked across all groups.
    """
    uniqueness_checks = [
        check
        for check in suite
        if isinstance(check, UniquenessCheck) and check.column in df.columns
    ]
    row_check_outcomes = [
        _evaluate_row_check(check, df.columns)
        for check in suite
        if check not in uniqueness_checks
    ]
    reports = [_evaluate_uniqueness_check(df, check, by) for check in uniqueness_checks]
    if row_check_outcomes:
        reports.append(
            df.groupBy(*by).agg(array(*row_check_outcomes).alias("outcomes"))
        )
    all_passed = forall("outcomes", lambda outcome: outcome["success"])
    return (
        reduce(DataFrame.unionByName, reports)
        .groupBy(*by)
        .agg(flatten(collect_list("outcomes")).alias("outcomes"))
        .select(*by, inline("outcomes"), all_passed.alias("suite_success"))
    )


def find_failed_values(
    df: DataFrame,
    by: Sequence[str],
    location_cols: Sequence[str],
    suite: Sequence[Check] = TRADE_SUITE,
) -> DataFrame:
    """Return one row per input row and failed check, with its ``location_cols`` and ``bad_value``.

    Each ``by`` group is validated independently, including uniqueness. ``checked`` and ``failed`` are per group.
    """
    checks = [check for check in suite if not isinstance(check, ColumnExistsCheck)]
    df = materialize(
        df.select(
            *by, *location_cols, *dict.fromkeys(check.column for check in checks)
        ),
        "checked-values",
    )
    outcome_structs = []
    for index, check in enumerate(checks):
        if isinstance(check, UniquenessCheck):
            duplicates = (
                df.filter(isnotnull(check.column))
                .groupBy(*by, check.column)
                .count()
                .filter("count > 1")
            )
            df = lookup_join(
                df,
                duplicates.withColumnRenamed("count", f"copies_{index}"),
                [*by, check.column],
            )
        is_invalid = (
            isnotnull(f"copies_{index}")
            if isinstance(check, UniquenessCheck)
            else check.fails()
        )
        label_cols = lit(check.name).alias("check_name"), lit(check.column).alias(
            "column_name"
        )
        outcome_structs.append(
            struct(
                *label_cols,
                F.col(check.column).alias("bad_value"),
                is_invalid.alias("fails"),
            )
        )
    outcomes = df.select(*by, *location_cols, inline(array(*outcome_structs)))
    key_cols = [*by, "check_name", "column_name"]
    counts = outcomes.groupBy(*key_cols).agg(
        count("bad_value").alias("checked"), count_if("fails").alias("failed")
    )
    return lookup_join(outcomes.filter("fails").drop("fails"), counts, key_cols)


def with_rejection_reasons(messages: DataFrame) -> DataFrame:
    """Add a ``reasons`` column to split messages, listing every rejection reason (empty if valid)."""
    missing_id = is_blank(F.col("transaction_id"))
    rejection_rules = {
        "missing_id": missing_id,
        "bad_id": ~missing_id & _ID_CHECK.fails(),
        "bad_time": isnull("transaction_date") | _TIME_CHECK.fails(),
        "bad_value": _VALUE_CHECK.fails(),
        "bad_side": _SIDE_CHECK.fails(),
    }
    return messages.withColumn("reasons", concat_matching_names(rejection_rules))


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return the valid messages from the output of :func:`with_rejection_reasons`."""
    return messages.filter(F.col("reasons") == "").drop("reasons")


def filter_rejected(messages: DataFrame) -> DataFrame:
    """Return messages rejected by :func:`with_rejection_reasons`, with the columns needed to fix and replay them."""
    return messages.filter(F.col("reasons") != "").select(
        "partition_id", "msg_offset", "reasons", F.col("msg_value").alias("raw_value")
    )


def _evaluate_row_check(check: Check, columns: Sequence[str]) -> Column:
    column_exists = check.column in columns
    if column_exists and isinstance(check, ValueCheck):
        return _build_outcome(check, count(check.column), count_if(check.fails()))
    return _build_outcome(check, lit(0), lit(0), success=lit(column_exists))


def _evaluate_uniqueness_check(
    df: DataFrame, check: UniquenessCheck, by: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(check.column, *by).agg(count(check.column).alias("copies"))
    total_occurrences = (
        F.sum("copies").over(Window.partitionBy(check.column))
        if by
        else F.col("copies")
    )
    counts = counts.withColumn("repeats", when(total_occurrences > 1, F.col("copies")))
    outcome = _build_outcome(
        check, zeroifnull(F.sum("copies")), zeroifnull(F.sum("repeats"))
    )
    return counts.groupBy(*by).agg(array(outcome).alias("outcomes"))


def _build_outcome(
    check: Check,
    checked_count: Column,
    failed_count: Column,
    success: Column | None = None,
) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        checked_count.cast("long").alias("checked"),
        failed_count.cast("long").alias("failed"),
        (failed_count == 0 if success is None else success).alias("success"),
    )
