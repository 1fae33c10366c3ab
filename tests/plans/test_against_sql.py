"""Check that every plan with reference SQL matches it exactly, regardless of the session time zone."""

import re

import pytest

from tests.support.compare import assert_matches_sql, get_reference_sql
from tradeloom.plans import daily_tables, daily_tables_sql, dimensions, dimensions_sql
from tradeloom.plans.catalog import discover_plans

UUID_PATTERN = "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"


@pytest.mark.parametrize(
    "plan", [plan for plan in discover_plans().values() if get_reference_sql(plan)]
)
def test_plan_matches_reference_sql(results, data_dir, plan):
    assert_matches_sql(results[plan].result(), get_reference_sql(plan), data_dir)


@pytest.mark.parametrize(
    ("plan", "sql", "id_column"),
    [
        (dimensions.load_securities, dimensions_sql.SECURITY_ENTRIES, "security_id"),
        (dimensions.load_regions, dimensions_sql.REGION_ENTRIES, "region_id"),
        (
            dimensions.load_external_dimensions,
            dimensions_sql.DIMENSION_ENTRIES,
            "entry_id",
        ),
        (
            daily_tables.performance_metrics,
            daily_tables_sql.PERFORMANCE_FIGURES,
            "performance_id",
        ),
        (daily_tables.record_anomalies, daily_tables_sql.ANOMALY_FIGURES, "anomaly_id"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plan_matches_reference_sql_and_adds_unique_ids(
    spark, data_dir, plan, sql, id_column
):
    result = plan(spark, data_dir)
    assert_matches_sql(result.drop(id_column, "description"), sql, data_dir)
    ids = result.filter(result[id_column].rlike(UUID_PATTERN)).select(id_column)
    assert ids.distinct().count() == result.count()


def test_upsert_preserves_existing_ids_and_assigns_unique_ids_to_new_rows(
    spark, data_dir
):
    result = dimensions.upsert_securities(spark, data_dir)
    assert_matches_sql(
        result.drop("security_id"), dimensions_sql.SECURITY_ACTIONS, data_dir
    )
    rows = result.collect()
    assert len({row.security_id for row in rows}) == len(rows)
    for row in rows:
        assert (
            re.match(UUID_PATTERN, row.security_id)
            if row.stored_id is None
            else row.security_id == row.stored_id
        )
