"""Tests for the physical plan and execution properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, date_from_unix_date, lit, sha1, when

from tests.support.compare import get_executed_plan
from tests.support.rows import make_trade
from tradeloom.operators.joins import lookup_join
from tradeloom.plans import anomalies, history, monitoring, performance, reports
from tradeloom.session import default_settings
from tradeloom.sources.landing import LandingFolder
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.topics import FolderTopic
from tradeloom.streaming.deduplication import start_trade_deduplication
from tradeloom.streaming.landing import start_csv_landing
from tradeloom.streaming.runner import await_all

# Disable automatic broadcasts and lower the AQE thresholds so Spark treats small tables as large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which about a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 20)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), sha1(F.bin("id")).alias("text")
    )


def test_lookup_join_handles_skew_when_lookup_is_grouped_by_join_key(spark, lopsided):
    with default_settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(
            lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
        )
    assert "SortMergeJoin(skew=true)" in plan


def test_skewed_partition_is_written_by_multiple_tasks(spark, lopsided, warehouse):
    df = lopsided.select(
        "text", date_from_unix_date(col("key").cast("int")).alias("date")
    )
    with default_settings(spark, LARGE_TABLE_CONF):
        stored = warehouse.store(TableSpec("lopsided", df.schema, "date"), df)
    assert sum("date=1970-01-01" in file for file in stored.inputFiles()) >= 4


def test_skewed_landing_stream_partition_is_written_by_multiple_tasks(
    spark, lopsided, runner, output
):
    topic = FolderTopic(spark, f"{output}-topic")
    value = concat_ws(",", "text", lit("2025-01-06,s1"), "key").cast("binary")
    topic.publish(lopsided.select(value.alias("msg_key"), value.alias("msg_value")))
    with default_settings(spark, LARGE_TABLE_CONF):
        await_all(start_csv_landing(topic, output, runner, console=False))
    assert (
        sum(
            "region_id=0/" in file
            for file in LandingFolder(spark, output).read().inputFiles()
        )
        >= 4
    )


def test_most_duplicates_are_dropped_before_state_store(spark, inbox, runner, output):
    trades = inbox.deliver("trades", [make_trade()] * 30_000).stream("trades")
    query = start_trade_deduplication(trades, output, runner)
    await_all([query])
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 10
    )


@pytest.mark.parametrize(
    "plan",
    [
        history.version_integrity_audit,
        history.trade_audit_trail,
        monitoring.sustained_lag_alerts,
        monitoring.job_outages,
    ],
)
def test_windows_over_unbounded_series_partition_or_order_by_time_slice(
    spark, awkward_dir, plan
):
    with default_settings(spark, LARGE_TABLE_CONF):
        executed_plan = get_executed_plan(plan(spark, awkward_dir))
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", executed_plan
    )
    assert windows and all("time_slice" in window for window in windows)
    assert "Broadcast" not in executed_plan and "Cartesian" not in executed_plan


@pytest.mark.parametrize(
    "plan", [reports.top_traded_securities, anomalies.anomaly_trade_drilldown]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_executed_plan(plan(spark, awkward_dir))
    )


def test_lag_alerts_use_three_shuffles(spark, awkward_dir):
    final_plan = get_executed_plan(
        monitoring.sustained_lag_alerts(spark, awkward_dir)
    ).split("== Initial Plan ==")[0]
    assert final_plan.count("Exchange") == 3


def test_as_of_filters_are_pushed_down(spark, awkward_dir):
    filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_executed_plan(history.known_as_of(spark, awkward_dir)),
    )[1]
    assert (
        "LessThanOrEqual(transaction_from" in filters
        and "GreaterThan(transaction_to" in filters
    )


def test_daily_closes_prune_unused_columns_and_aggregates(spark, awkward_dir):
    plan = get_executed_plan(performance.daily_returns(spark, awkward_dir))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert "partial_max(last_trade" in plan and "partial_min" not in plan
