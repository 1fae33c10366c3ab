"""Jobs that store derived results in bitemporal tables to support point-in-time queries."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, trunc

from tradeloom.operators.bitemporal import current, snapshots_as_of, with_valid_period
from tradeloom.operators.detectors import detect_zscore_anomalies
from tradeloom.operators.performance import compute_period_performance
from tradeloom.operators.prices import compute_daily_closes
from tradeloom.operators.revisions import VersioningConfig, compute_version_changes
from tradeloom.operators.volumes import METRIC_KEY, compute_volume_metrics
from tradeloom.schemas import DATE, DOUBLE, SYSTEM_PERIOD, STRING, VALID_PERIOD, schema
from tradeloom.scratch import materialize
from tradeloom.sources.tables import Table, TableSpec, get_max_timestamp
from tradeloom.sources.warehouse import Warehouse

RESCORE_TOLERANCE = 0.00001

PERFORMANCE_HISTORY = TableSpec(
    "performance_history",
    schema(
        security_id=STRING,
        month_start=DATE,
        **SYSTEM_PERIOD,
        start_date=DATE,
        end_date=DATE,
        roi=DOUBLE,
        volatility=DOUBLE,
        **VALID_PERIOD,
        closes_digest=STRING,
    ),
    "month_start",
)
ANOMALY_HISTORY = TableSpec(
    "anomaly_history",
    schema(
        security_id=STRING,
        region_id=STRING,
        date=DATE,
        **SYSTEM_PERIOD,
        anomaly_type=STRING,
        anomaly_score=DOUBLE,
        end_reason=STRING,
        **VALID_PERIOD,
        latest_score=DOUBLE,
    ),
    "month",
    lambda: trunc("date", "month"),
)

Scope = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def whole_table(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the scope of a run that covers the entire table."""
    return rows


def record_runs(
    table: Table,
    results: DataFrame,
    runs: Sequence[datetime],
    versioning: VersioningConfig,
    scope: Scope = whole_table,
) -> None:
    """Merge each run's results into a versioned table, closing superseded versions and inserting new ones.

    ``results`` has the table's columns, excluding the system period, plus ``run_at``. If the runs covered only
    part of the table, ``scope`` selects that part, and versions outside it stay open. Runs earlier than the
    latest system timestamp in scope are skipped, so reruns are idempotent.
    """
    table.recover()
    is_new = not table.exists()
    existing_df = scope(table.read())
    watermark = (
        None if is_new else get_max_timestamp(existing_df, greatest(*SYSTEM_PERIOD))
    )
    runs = sorted(run for run in set(runs) if watermark is None or run >= watermark)
    if not runs:
        _log.warning(
            "Nothing recorded in %s, which already has later versions from %s",
            table.spec.name,
            watermark,
        )
        return
    result_fields = [
        field for field in table.spec.schema if field.name in results.columns
    ]
    typed_df = results.select(
        *(col(field.name).try_cast(field.dataType) for field in result_fields), "run_at"
    )
    version_changes = compute_version_changes(
        current(existing_df), typed_df, runs, versioning
    )
    if is_new:
        table.replace(version_changes)
        return
    version_changes = materialize(version_changes, "revised-versions")
    # A rerun with different input replaces the versions it opened, which would otherwise have zero duration.
    upserts = version_changes.filter(
        ~col("transaction_to").eqNullSafe(col("transaction_from"))
    )
    table.merge(upserts, version_changes.select(*versioning.key, "transaction_from"))


def record_performance_history(
    warehouse: Warehouse, history: DataFrame, runs: Sequence[datetime]
) -> None:
    """Record monthly ROI and volatility as of each run. A version stays open until its closing prices change."""

    def has_same_closes(old: Column, new: Column) -> Column:
        return old["closes_digest"] == new["closes_digest"]

    closes = compute_daily_closes(snapshots_as_of(history, runs), by=["run_at"])
    monthly_df = with_valid_period(
        compute_period_performance(closes, "month", by=["run_at"]),
        "start_date",
        "end_date",
    )
    versioning = VersioningConfig(["security_id", "month_start"], has_same_closes)
    record_runs(warehouse.table(PERFORMANCE_HISTORY), monthly_df, runs, versioning)


def record_anomaly_history(
    warehouse: Warehouse, history: DataFrame, runs: Sequence[datetime]
) -> None:
    """Record volume anomalies as of each run. A version stays open until it is rescored or no longer detected."""

    def is_score_within_tolerance(old: Column, new: Column) -> Column:
        return F.abs(new["latest_score"] - old["latest_score"]) <= RESCORE_TOLERANCE

    metrics = compute_volume_metrics(snapshots_as_of(history, runs), by=["run_at"])
    anomalies = with_valid_period(
        detect_zscore_anomalies(metrics, by=["run_at"]), "date", "date"
    ).withColumns({"anomaly_score": F.abs("score"), "latest_score": col("score")})
    versioning = VersioningConfig(
        METRIC_KEY, is_score_within_tolerance, following=["latest_score"]
    )
    record_runs(warehouse.table(ANOMALY_HISTORY), anomalies, runs, versioning)
