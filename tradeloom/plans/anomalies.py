"""Statistical and model-based detection of volume and price anomalies in the current trades."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.functions.dates import end_of_day
from tradeloom.jobs import derived_tables
from tradeloom.jobs.model_findings import record_model_findings, retrain
from tradeloom.models.autoencoder import Autoencoder
from tradeloom.models.features import build_volume_features
from tradeloom.models.isolation_forest import IsolationForest
from tradeloom.models.kmeans import KMeans
from tradeloom.models.plane import PrincipalPlane
from tradeloom.models.saved import FLAGGED_ROWS_SCHEMA, Detector, InsufficientDataError
from tradeloom.models.scoring import detect_anomalies
from tradeloom.operators import clipping, detectors, prices
from tradeloom.operators.dimensions import enrich_with_regions, enrich_with_securities
from tradeloom.operators.volumes import compute_volume_metrics
from tradeloom.plans.daily_tables import BUSINESS_DAY
from tradeloom.scratch import materialize, new_scratch_path
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.files import create_empty_df
from tradeloom.sources.warehouse import ANOMALIES, Warehouse

SCORING_FROM = date(2025, 3, 1)
# (scoring start date, run timestamp) for each run.
RETRAINING_RUNS = (
    (date(2025, 2, 1), datetime(2025, 3, 16, tzinfo=UTC)),
    (SCORING_FROM, datetime(2025, 3, 17, tzinfo=UTC)),
)


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose mean trade volume is at least three standard deviations from the series' rolling mean."""
    return detectors.detect_zscore_anomalies(_load_metrics(spark, data_dir))


def moving_average_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose mean trade volume deviates from its moving average by at least 75%."""
    return detectors.detect_moving_average_anomalies(_load_metrics(spark, data_dir))


def price_spike_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily returns at least three standard deviations from the security's rolling mean return."""
    return detectors.detect_price_spike_anomalies(
        prices.compute_daily_closes(DataFolder(spark, data_dir).current_trades())
    )


def exponential_average_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every day of each volume series against its exponential moving average and flag anomalies."""
    return detectors.compute_ema_scores(_load_metrics(spark, data_dir))


def clipped_volume_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's baseline trade volume using iterative three-sigma clipping."""
    return clipping.compute_clipped_volume_baselines(
        DataFolder(spark, data_dir).current_trades()
    )


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect individual trades priced at least 10% away from their security's previous close."""
    return prices.detect_off_market_trades(DataFolder(spark, data_dir).current_trades())


def anomaly_trade_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest trades for each high-volume anomaly, for analyst review."""
    source = DataFolder(spark, data_dir)
    anomalies = zscore_anomalies(spark, data_dir).filter(
        col("anomaly_type") == "high_volume"
    )
    top_trades = detectors.get_top_trades_per_anomaly(
        materialize(anomalies, "findings"), source.current_trades()
    )
    enriched = enrich_with_regions(
        enrich_with_securities(top_trades, source.table("securities")),
        source.table("regions"),
    )
    return enriched.select(*top_trades.columns, "security_name", "country")


def kmeans_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily volume metrics by distance to the nearest of four k-means centroids."""
    return detect_anomalies(_load_features(spark, data_dir), KMeans.fit)


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily volume metrics with an isolation forest."""
    return detect_anomalies(_load_features(spark, data_dir), IsolationForest.fit)


def reconstruction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily volume metrics by the reconstruction error of a two-component linear autoencoder."""
    return detect_anomalies(_load_features(spark, data_dir), PrincipalPlane.fit)


def autoencoder_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily volume metrics by the reconstruction error of a non-linear autoencoder."""
    return detect_anomalies(_load_features(spark, data_dir), Autoencoder.fit)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, first_day: date = SCORING_FROM
) -> DataFrame:
    """Train and save a detector on the days before ``first_day``, then load it and score the remaining days."""
    features = materialize(_load_features(spark, data_dir), "features")
    in_scoring_period = col("date") >= first_day
    model_path = new_scratch_path(spark, "detector")
    try:
        Detector.train(features.filter(~in_scoring_period)).save(spark, model_path)
    except InsufficientDataError:
        return create_empty_df(spark, FLAGGED_ROWS_SCHEMA)
    return Detector.load(spark, model_path).flag(features.filter(in_scoring_period))


def record_model_anomalies(
    spark: SparkSession, data_dir: str, first_day: date = SCORING_FROM
) -> DataFrame:
    """Train an isolation forest on the days before ``first_day`` and record anomalies in the remaining days."""
    features = materialize(_load_features(spark, data_dir), "features")
    warehouse = Warehouse.in_scratch(spark)
    with suppress(InsufficientDataError):
        detector = Detector.train(
            features.filter(col("date") < first_day), "isolation_forest"
        )
        record_model_findings(
            warehouse, detector, features, first_day, end_of_day(BUSINESS_DAY)
        )
    return warehouse.table(ANOMALIES).read()


def retrain_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[date, datetime]] = RETRAINING_RUNS,
) -> DataFrame:
    """Record statistical anomalies, retrain the model for each of ``runs``, and return the anomalies table."""
    trades = DataFolder(spark, data_dir).current_trades()
    warehouse = Warehouse.in_scratch(spark)
    metrics = materialize(compute_volume_metrics(trades), "metrics")
    records = detectors.build_anomaly_records(
        metrics, prices.compute_daily_closes(trades)
    )
    derived_tables.record_anomalies(warehouse, records, end_of_day(BUSINESS_DAY))
    for first_day, run_at in runs:
        with suppress(InsufficientDataError):
            retrain(warehouse, build_volume_features(metrics), first_day, run_at)
    return (
        warehouse.table(ANOMALIES)
        .read()
        .withColumn("anomaly_score", col("anomaly_score").cast("double"))
    )


def _load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_volume_metrics(DataFolder(spark, data_dir).current_trades())


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_volume_features(_load_metrics(spark, data_dir))
