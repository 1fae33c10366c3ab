"""Jobs that compact a landing folder's small files into a typed table and load it into the warehouse."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from tradeloom.functions.amounts import exact_sum
from tradeloom.functions.dates import EPOCH
from tradeloom.operators.parsing import drop_missing_ids, cast_trade_columns
from tradeloom.scratch import materialize
from tradeloom.sources.files import Location
from tradeloom.sources.landing import LandingFolder
from tradeloom.sources.warehouse import TRANSACTIONS, Warehouse
from tradeloom.streaming.warehouse_load import append_new_trades

LANDED_TRADES = replace(TRANSACTIONS, name="landed_trades")

_log = logging.getLogger(__name__)


class CompactionError(RuntimeError):
    """Raised when the compacted row counts do not match those of the landing folder."""


def compact(
    landing: LandingFolder, warehouse: Warehouse, since: date | None = None
) -> list[date]:
    """Overwrite the ``LANDED_TRADES`` partition of each landed date (from ``since``, if given) and return the dates.

    Nothing is overwritten unless the row counts match. The epoch placeholder that landing writes for unparseable
    trade timestamps is converted back to null. The landing folder is not modified, so the job is idempotent.
    """
    if not Location(landing.spark, landing.path).exists():
        raise FileNotFoundError(f"There is no landing folder at {landing.path}.")
    raw_df = landing.read()
    if since:
        raw_df = raw_df.filter(col("trade_date") >= since)
    typed_df = cast_trade_columns(raw_df).withColumn(
        "transaction_date", nullif("transaction_date", lit(EPOCH))
    )
    typed_df = materialize(
        typed_df.withColumn("trade_date", LANDED_TRADES.partition()), "compacted"
    )
    expected = _count_rows_per_day(raw_df)
    actual = _count_rows_per_day(typed_df)
    if mismatched_days := sorted(
        str(day) for day in expected | actual if expected.get(day) != actual.get(day)
    ):
        raise CompactionError(
            f"Row counts would differ after compaction on {', '.join(mismatched_days)}."
        )
    warehouse.table(LANDED_TRADES).overwrite_partitions(typed_df)
    _log.info("Compacted %d rows of %d days", sum(expected.values()), len(expected))
    return sorted(expected)


def load_landed(
    landing: LandingFolder, warehouse: Warehouse, since: date | None = None
) -> None:
    """Compact a landing folder and append any trades not already in the transactions table."""
    days = compact(landing, warehouse, since)
    append_new_trades(
        drop_missing_ids(warehouse.table(LANDED_TRADES).read(days)), warehouse
    )


def get_partition_stats(warehouse: Warehouse) -> DataFrame:
    """Return control totals and the file count for each daily partition of ``LANDED_TRADES``."""
    return (
        warehouse.table(LANDED_TRADES)
        .scan()
        .withColumn("file", col("_metadata.file_name"))
        .groupBy("trade_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("region_id").alias("region_count"),
            exact_sum("trade_value").alias("total_trade_value"),
            F.max("transaction_from").alias("last_recorded"),
            count_distinct("file").alias("file_count"),
        )
    )


def _count_rows_per_day(trades: DataFrame) -> dict[date, int]:
    return dict(trades.groupBy("trade_date").count().collect())
