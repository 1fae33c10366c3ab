"""The landing folder: trades as headerless CSV, partitioned by ``trade_date=<day>/region_id=<id>``.

Files contain the trade columns in order, excluding ``region_id``, which can hold arbitrary text in a message. Values
that are invalid as directory names even when escaped go to ``region_id=_other`` and are stored in a trailing column.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.schemas import DATE, STRING, TRADE_COLUMNS, schema
from tradeloom.session import default_settings
from tradeloom.sources.files import Location, read_output, write_balanced

# CSV options that round-trip any text, including whitespace, quotes, backslashes and line breaks.
LOSSLESS_CSV = {
    "escape": '"',
    # If unset, this defaults to NUL, which the reader then drops from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Force the writer to quote a leading byte order mark, so the reader does not treat it as the file's BOM.
    "comment": "\ufeff",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_PARTITION_COLUMNS = ("trade_date", "region_id")
_DATA_COLUMNS = (
    *(name for name in TRADE_COLUMNS if name != "region_id"),
    "unfit_region_id",
)
_MAX_NAME_BYTES = 255
# Spark escapes each of these characters to three bytes in a partition directory name.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
# Paths cannot contain NUL, and Spark interprets the other two as a null partition and an in-progress copy.
_RESERVED_NAME_PATTERN = r"\x00|\A__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z"
# List all date partitions in one job. By default Spark lists up to 32 sequentially, with a job for each one's regions.
_LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2"}


@dataclass(frozen=True)
class LandingFolder:
    """Stores raw or typed trades with their ``trade_date`` and reads them back as nullable strings."""

    spark: SparkSession
    path: str

    def stream_writer(self, trades: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch atomically."""
        # Without the rebalance, every task would write a file to every partition directory.
        df = self._laid_out(trades).hint("rebalance", *_PARTITION_COLUMNS)
        return (
            df.writeStream.format("csv")
            .partitionBy(*_PARTITION_COLUMNS)
            .options(path=self.path, **LOSSLESS_CSV)
        )

    def append(self, trades: DataFrame) -> None:
        """Append trades from a batch job."""
        write_balanced(
            self._laid_out(trades),
            self.path,
            "append",
            _PARTITION_COLUMNS,
            "csv",
            **LOSSLESS_CSV
        )

    def read(self) -> DataFrame:
        """Read the 13 trade columns as strings, plus ``trade_date``."""
        read_schema = schema(
            **dict.fromkeys(_DATA_COLUMNS, STRING), trade_date=DATE, region_id=STRING
        )
        with default_settings(self.spark, _LISTING_SETTINGS):
            df = read_output(self.spark, self.path, read_schema, "csv", **LOSSLESS_CSV)
        region = coalesce("unfit_region_id", "region_id")
        return df.withColumn("region_id", region).select(*TRADE_COLUMNS, "trade_date")

    def _laid_out(self, trades: DataFrame) -> DataFrame:
        region = nullif(col("region_id"), lit(""))
        name_bytes = (
            len("region_id=")
            + octet_length(region)
            + 2 * regexp_count(region, lit(_ESCAPED_CHARS_PATTERN))
        )
        is_invalid = (name_bytes > _MAX_NAME_BYTES) | region.rlike(
            _RESERVED_NAME_PATTERN
        )
        if not Location(self.spark, self.path).allows_unicode():
            is_invalid |= octet_length(region) > length(region)
        sanitized_df = trades.withColumns(
            {
                "unfit_region_id": when(is_invalid, region),
                "region_id": when(is_invalid, "_other").otherwise(region),
            }
        )
        return sanitized_df.select(*_DATA_COLUMNS, *_PARTITION_COLUMNS)
