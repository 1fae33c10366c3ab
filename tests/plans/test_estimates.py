"""Check that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

from pyspark.sql.functions import col, desc, when

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import at, make_df, make_trade
from tradeloom.operators import estimates
from tradeloom.plans import reports, reports_sql
from tradeloom.schemas import REGIONS


def assert_ranks_are_close(row, sorted_values):
    size = len(sorted_values)
    for name in ("p50", "p90", "p95", "p99") & row.keys():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        tolerance = 0.001 * size + 1
        assert min_rank <= max_rank, f"{name} of {row} is none of the values"
        assert (
            min_rank - tolerance <= int(name[1:]) / 100 * size <= max_rank + tolerance
        ), f"{name} of {row}"


def assert_quantiles_are_close(result, sql, data_dir):
    estimated = result.toArrow()
    exact = run_sql(sql, data_dir)
    key, *exact_columns, _ = exact.column_names
    assert_same_rows(
        estimated.select([key, *exact_columns]), exact.select([key, *exact_columns])
    )
    values_by_key = {row[key]: row["sorted_values"] for row in exact.to_pylist()}
    for row in estimated.to_pylist():
        assert_ranks_are_close(row, values_by_key[row[key]])


def test_volume_quantiles(spark, data_dir):
    assert_quantiles_are_close(
        reports.approx_volume_quantiles(spark, data_dir),
        reports_sql.SORTED_VOLUMES,
        data_dir,
    )


def test_recording_delay_quantiles(spark, data_dir):
    result = reports.approx_recording_delay(spark, data_dir)
    assert_quantiles_are_close(result, reports_sql.SORTED_RECORDING_DELAYS, data_dir)


def test_volume_quantiles_distinguish_values_beyond_double_precision(spark):
    step = Decimal("0.00001")
    volumes = {
        "largest": [10**15 - step * n for n in range(1, 300)],
        "mixed": [-(10**14) + step * n for n in range(100)]
        + [step * n for n in range(50)]
        + [10**12 + step] * 5,
        "many": [step * (n * 7919 % 100_003) for n in range(60_000)],
    }
    trades = [
        make_trade(security_id=name, trade_volume=volume)
        for name in volumes
        for volume in volumes[name]
    ]
    result = (
        estimates.estimate_volume_quantiles(make_df(spark, trades))
        .toArrow()
        .to_pylist()
    )
    assert len(result) == len(volumes)
    for row in result:
        assert_ranks_are_close(row, sorted(volumes[row["security_id"]]))


def test_active_security_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact = run_sql(reports_sql.EXACT_ACTIVE_SECURITIES, data_dir)
    assert_same_rows(reports.approx_active_securities(spark, data_dir), exact)


def test_large_active_security_counts_are_within_tolerance_and_ignore_duplicates(spark):
    trades = spark.range(200_000).select(
        col("id").cast("string").alias("security_id"),
        (col("id") % 3).cast("string").alias("region_id"),
        when(col("id") < 80_000, at(0)).otherwise(at(6)).alias("transaction_date"),
    )
    regions = make_df(spark, [], REGIONS)
    baseline = estimates.estimate_active_securities(trades, regions)
    last_day = baseline.orderBy(desc("date")).first()
    assert abs(last_day.day_securities / 120_000 - 1) < 0.05
    assert abs(last_day.week_securities / 200_000 - 1) < 0.05
    with_duplicates = estimates.estimate_active_securities(
        trades.union(trades).repartition(5), regions
    )
    assert_same_rows(with_duplicates.drop("trade_count"), baseline.drop("trade_count"))
