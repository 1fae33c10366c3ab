"""Test helpers for comparing rows regardless of order and inspecting query plans and data files."""

import importlib
import io
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.plans.catalog import Plan
from tradeloom.sources.data_folder import INPUT_TABLES
from tradeloom.sources.tables import Table


def get_reference_sql(plan: Plan) -> str | None:
    """Return the reference SQL for a plan's full result, or None if it has none."""
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Float tolerance is 1e-9, absolute or relative."""
    actual, expected = _group_floats_by_key(collect_rows(actual)), _group_floats_by_key(
        collect_rows(expected)
    )
    actual_counts, expected_counts = (
        Counter({key: len(floats) for key, floats in groups.items()})
        for groups in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
    for key, floats in actual.items():
        for left, right in zip(sorted(floats), sorted(expected[key]), strict=True):
            assert all(map(_close, left, right)), f"{key}: {left} instead of {right}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(table: Table, partition: date) -> set[str]:
    """Return the data file names in a partition. Every write generates new file names."""
    return {
        file.name
        for file in Path(table.path).glob(
            f"{table.spec.partition_by}={partition}/*.parquet"
        )
    }


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _close(left: float, right: float) -> bool:
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def _group_floats_by_key(rows: list[tuple]) -> dict[tuple, list[list[float]]]:
    grouped = defaultdict(list)
    for row in rows:
        key = tuple(... if isinstance(value, float) else value for value in row)
        grouped[key].append([value for value in row if isinstance(value, float)])
    return grouped
