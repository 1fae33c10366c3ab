"""Jobs that write model-detected anomalies to the anomalies table, alongside the statistical ones."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from tradeloom.jobs.derived_tables import record_anomalies
from tradeloom.models.saved import Detector
from tradeloom.operators.detectors import to_anomaly_records
from tradeloom.sources.files import Location
from tradeloom.sources.warehouse import Warehouse


def record_model_findings(
    warehouse: Warehouse,
    detector: Detector,
    features: DataFrame,
    cutoff_date: date,
    at: datetime,
) -> None:
    """Score features from ``cutoff_date`` onward and write the flagged rows under the detector's anomaly type.

    The results supersede earlier anomalies of that type on those dates. Other detectors' anomalies are unaffected.
    """
    anomaly_type = (
        "reconstruction_error"
        if detector.kind == "plane"
        else f"{detector.kind}_outlier"
    )
    in_scope = col("date") >= cutoff_date
    flagged_df = (
        detector.flag(features.filter(in_scope))
        .filter("flagged")
        .withColumn("anomaly_type", lit(anomaly_type))
    )
    message_template = f"Volume metrics score %.3f against a threshold of %.3f in the run of {at.astimezone(UTC)}"
    records = to_anomaly_records(
        flagged_df, format_string(message_template, "score", "threshold")
    )
    record_anomalies(
        warehouse, records, at, lambda df: df.filter(in_scope), [anomaly_type]
    )


def retrain(
    warehouse: Warehouse,
    features: DataFrame,
    cutoff_date: date,
    at: datetime,
    kind: str = "plane",
) -> None:
    """Train a detector on data before ``cutoff_date``, save it in the warehouse, and record anomalies from then on.

    A rerun reuses the saved detector instead of training again.
    """
    spark = warehouse.spark
    path = f"{warehouse.root}/models/{kind}-before-{cutoff_date}-at-{at.astimezone(UTC):%Y%m%dT%H%M%S}"
    if not Location(spark, path).holds("_SUCCESS"):
        Detector.train(features.filter(col("date") < cutoff_date), kind).save(
            spark, path, "replace"
        )
    record_model_findings(
        warehouse, Detector.load(spark, path), features, cutoff_date, at
    )
