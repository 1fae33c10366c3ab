"""The warehouse: two dimension tables, the trade history and five tables derived from it."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tradeloom import schemas
from tradeloom.functions.dates import filing_day
from tradeloom.scratch import new_scratch_path
from tradeloom.sources.tables import ConnectorTable, Table, TableSpec

SECURITIES = TableSpec("securities", schemas.SECURITIES)
REGIONS = TableSpec("regions", schemas.REGIONS)
TRANSACTIONS = TableSpec(
    "transactions",
    schemas.TRADES,
    "trade_date",
    lambda: filing_day("transaction_date"),
    ("transaction_date",),
)
TRANSACTION_SUMMARY = TableSpec(
    "transaction_summary", schemas.TRANSACTION_SUMMARY, "transaction_date"
)
HISTORICAL_PRICES = TableSpec("historical_prices", schemas.HISTORICAL_PRICES, "date")
PERFORMANCE_METRICS = TableSpec(
    "performance_metrics",
    schemas.PERFORMANCE_METRICS,
    "month",
    lambda: trunc("start_date", "month"),
)
TRANSACTION_METRICS = TableSpec(
    "transaction_metrics", schemas.TRANSACTION_METRICS, "date"
)
ANOMALIES = TableSpec(
    "anomalies", schemas.ANOMALIES, "month", lambda: trunc("date", "month")
)

WAREHOUSE_TABLES = (
    SECURITIES,
    REGIONS,
    TRANSACTIONS,
    TRANSACTION_SUMMARY,
    HISTORICAL_PRICES,
    PERFORMANCE_METRICS,
    TRANSACTION_METRICS,
    ANOMALIES,
)

ROLLING_PERFORMANCE = TableSpec(
    "rolling_performance",
    schemas.ROLLING_PERFORMANCE,
    "month",
    lambda: trunc("end_date", "month"),
)

# Internal tables for the trade history: changes not yet compacted into the transactions table, changes already
# compacted, and the loaded versions as they were before a change closed them.
PENDING_CHANGES = TableSpec("pending_changes", schemas.TRADE_CHANGES)
COMPACTED_CHANGES = TableSpec("folded_changes", schemas.TRADE_CHANGES)
CLOSED_ORIGINALS = replace(TRANSACTIONS, name="closed_originals")

# Internal tables for the refresh job: timestamps of completed runs, the last processed state of each trade date,
# keys of the daily metrics changed by an incomplete run, and the unrounded metrics, which let it detect exactly
# the same anomalies as a full rebuild.
REFRESHES = TableSpec("refreshes", schemas.schema(as_of=schemas.TIMESTAMP))
PROCESSED_DAYS = TableSpec(
    "seen_days",
    schemas.schema(day=schemas.STRING, files=schemas.STRING, last_change=schemas.LONG),
)
CHANGED_METRIC_KEYS = TableSpec(
    "changed_figures", schemas.schema(security_id=schemas.STRING, date=schemas.DATE)
)
UNROUNDED_METRICS = TableSpec("unrounded_metrics", schemas.UNROUNDED_METRICS, "date")

# These tables are created lazily, when a job first needs them.
AUXILIARY_TABLES = (
    ROLLING_PERFORMANCE,
    PENDING_CHANGES,
    COMPACTED_CHANGES,
    CLOSED_ORIGINALS,
    REFRESHES,
    PROCESSED_DAYS,
    CHANGED_METRIC_KEYS,
    UNROUNDED_METRICS,
)


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root directory. If ``database`` is set, public tables are registered in the catalog."""

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the public or internal table for ``spec``."""
        is_public = spec in (*WAREHOUSE_TABLES, ROLLING_PERFORMANCE)
        return Table(self.spark, self.root, spec, self.database if is_public else None)

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()


@dataclass(frozen=True)
class ExternalWarehouse:
    """Warehouse tables in an external system. ``{table}`` in the connector options is replaced by the table name."""

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "One of the options must hold {table}, or all tables would be the same one."
            )

    def table(self, spec: TableSpec) -> ConnectorTable:
        """Return the external table for ``spec``."""
        options = {
            key: value.replace("{table}", spec.name)
            for key, value in self.options.items()
        }
        return ConnectorTable(self.spark, self.format, options)
