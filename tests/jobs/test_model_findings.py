from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import at, make_daily_trades, day_at
from tradeloom.jobs.derived_tables import record_anomalies
from tradeloom.jobs.model_findings import record_model_findings
from tradeloom.models.features import build_volume_features
from tradeloom.models.saved import Detector
from tradeloom.operators.detectors import build_anomaly_records
from tradeloom.operators.prices import compute_daily_closes
from tradeloom.operators.volumes import METRIC_KEY, compute_volume_metrics
from tradeloom.plans import anomalies
from tradeloom.plans.daily_tables_sql import ANOMALY_FIGURES
from tradeloom.schemas import SYSTEM_PERIOD
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.warehouse import ANOMALIES


def test_model_and_statistical_anomalies_are_versioned_independently(spark, warehouse):
    trades = make_daily_trades(spark, "trade_volume", [10, 10, 10, 10, 11, 15])
    features = build_volume_features(compute_volume_metrics(trades))
    table = warehouse.table(ANOMALIES)
    detector = replace(
        Detector.train(features.filter(col("date") < day_at(5)), "kmeans"),
        threshold=1.0,
    )

    record_model_findings(warehouse, detector, features, day_at(0), at(10))
    record_anomalies(
        warehouse,
        build_anomaly_records(
            compute_volume_metrics(trades), compute_daily_closes(trades)
        ),
        at(11),
    )
    record_model_findings(
        warehouse, replace(detector, threshold=99.0), features, day_at(0), at(12)
    )

    versions = table.read().select(
        "date", "anomaly_type", "transaction_from", "transaction_to"
    )
    assert_same_rows(
        versions,
        [
            (day_at(5), "kmeans_outlier", at(10), at(12)),
            (day_at(5), "high_volume", at(11), None),
        ],
    )


def test_records_new_rows_at_or_above_99th_percentile_of_training_scores(
    spark, awkward_dir
):
    features = build_volume_features(
        compute_volume_metrics(DataFolder(spark, awkward_dir).current_trades())
    )
    is_new = col("date") >= anomalies.SCORING_FROM
    scored = Detector.train(features.filter(~is_new), "isolation_forest").model.score(
        features
    )
    training_scores = sorted(row.score for row in scored.filter(~is_new).collect())
    expected = scored.filter(
        is_new & (col("score") >= training_scores[len(training_scores) * 99 // 100])
    )
    actual = anomalies.record_model_anomalies(spark, awkward_dir)
    assert not actual.isEmpty()
    assert_same_rows(actual.select(*METRIC_KEY), expected.select(*METRIC_KEY))


def test_retraining_replaces_only_same_model_anomalies_from_scoring_date(
    spark, awkward_dir
):
    versions = anomalies.retrain_anomaly_model(
        spark, awkward_dir, 2 * anomalies.RETRAINING_RUNS
    )
    (first_cutoff, first_run_at), (second_cutoff, second_run_at) = (
        anomalies.RETRAINING_RUNS
    )
    first_scores, second_scores = (
        anomalies.score_with_saved_model(spark, awkward_dir, day)
        for day in (first_cutoff, second_cutoff)
    )
    closed_at = when(col("date") >= second_cutoff, lit(second_run_at))
    anomaly_cols = *METRIC_KEY, F.round("score", 5)
    expected = first_scores.filter("flagged").select(
        *anomaly_cols, lit(first_run_at), closed_at
    )
    expected = expected.union(
        second_scores.filter("flagged").select(
            *anomaly_cols, lit(second_run_at), lit(None)
        )
    )

    is_model_anomaly = col("anomaly_type") == "reconstruction_error"
    assert not expected.isEmpty()
    assert_same_rows(
        versions.filter(is_model_anomaly).select(
            *METRIC_KEY, "anomaly_score", *SYSTEM_PERIOD
        ),
        expected,
    )
    other_anomalies = versions.filter(~is_model_anomaly).drop(
        "anomaly_id", "description", "anomaly_score"
    )
    assert_matches_sql(
        other_anomalies,
        f"SELECT * EXCLUDE (anomaly_score) FROM ({ANOMALY_FIGURES})",
        awkward_dir,
    )
