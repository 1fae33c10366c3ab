"""Data quality checks for the trade topic and the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.jobs.messages import quarantine_topic
from tradeloom.jobs.trade_files import validate_lines
from tradeloom.operators import deduplication, integrity
from tradeloom.operators.detectors import build_anomaly_records
from tradeloom.operators.parsing import parse_trade_messages, split_messages
from tradeloom.operators.performance import build_performance_records
from tradeloom.operators.prices import compute_daily_closes
from tradeloom.operators.quality import run_suite
from tradeloom.operators.volumes import compute_volume_metrics
from tradeloom.scratch import materialize
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.warehouse import Warehouse


def validate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine quality checks on the trade topic and return per-check and overall results."""
    return run_suite(split_messages(DataFolder(spark, data_dir).topic().read()))


def validate_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered files before publishing and return each failed check with its line and value."""
    return validate_lines(DataFolder(spark, data_dir).table("trade_file_lines"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trade messages with their raw values and rejection reasons, for repair and replay."""
    return quarantine_topic(
        Warehouse.in_scratch(spark), DataFolder(spark, data_dir).topic()
    )


def deduplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest recorded row for each trade id, with its row count before deduplication."""
    return deduplication.deduplicate_trades(DataFolder(spark, data_dir).table("trades"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trade ids and dimension keys, distinguishing exact duplicates from differing versions."""
    data = DataFolder(spark, data_dir)
    key_cols = {
        "trades": "transaction_id",
        "securities": "security_id",
        "regions": "region_id",
    }
    return _union_with_table_name(
        *(
            (name, integrity.find_duplicate_keys(data.table(name), key))
            for name, key in key_cols.items()
        )
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find security and region ids in stored trades that are missing from the dimension tables."""
    data = DataFolder(spark, data_dir)
    return integrity.find_orphan_keys(
        data.table("trades"), data.table("securities"), data.table("regions")
    )


def derived_table_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the performance and anomaly tables that are missing from the dimension tables."""
    data = DataFolder(spark, data_dir)
    securities = data.table("securities")
    regions = data.table("regions")
    trades = data.current_trades()
    closes = compute_daily_closes(trades)
    anomalies = build_anomaly_records(compute_volume_metrics(trades), closes).select(
        "security_id", "region_id"
    )
    anomalies = materialize(anomalies, "anomaly-keys")
    return _union_with_table_name(
        (
            "performance_metrics",
            integrity.orphans(
                build_performance_records(closes), securities, "security_id"
            ),
        ),
        ("anomalies", integrity.orphans(anomalies, securities, "security_id")),
        ("anomalies", integrity.orphans(anomalies, regions, "region_id")),
    )


def inconsistent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current trades whose fields are inconsistent with each other or with the securities dimension."""
    data = DataFolder(spark, data_dir)
    return integrity.find_inconsistent_trades(
        data.current_trades(), data.table("securities")
    )


def topic_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, mismatched, topic-only and warehouse-only trade versions per recorded date."""
    data = DataFolder(spark, data_dir)
    return integrity.summarize_daily_reconciliation(
        parse_trade_messages(data.topic().read()), data.table("trades")
    )


def _union_with_table_name(*table_results: tuple[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in table_results
    )
    return reduce(DataFrame.union, labelled_dfs)
