"""Readers for the headerless UTF-8 CSV files delivered by trading desks.

Files are read as text lines and parsed later, because Spark's CSV reader skips blank lines and does not expose
a line's field count. Large files are still split across tasks. A multipart delivery can be supplied
as a ``file_name=<name>`` subdirectory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)

from tradeloom.operators.joins import lookup_join
from tradeloom.scratch import materialize
from tradeloom.sources.files import MAX_BATCH_BYTES


def read_trade_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at ``path`` as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Each task numbers the lines in its input split, so the per-file running total only needs each split's line count.
    """
    split_id = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "stretch"
    )
    lines = _select_lines_with_file_name(spark.read.text(path), split_id).withColumn(
        "line_no", monotonically_increasing_id()
    )
    lines = materialize(lines, "lines")
    split_stats = lines.groupBy("file_name", "stretch").agg(
        count("*").alias("size"), F.max("line_no").alias("last")
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("stretch")
    ) - col("last")
    joined_df = lookup_join(
        lines, split_stats.select("stretch", line_offset.alias("shift")), ["stretch"]
    )
    return joined_df.select(
        "file_name", (col("line_no") + col("shift")).alias("line_no"), "line_text"
    )


def stream_trade_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of the files under ``path``, reading each file once."""
    # By default Spark ignores files more than a week older than the newest one, which could skip backfills.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return _select_lines_with_file_name(reader.text(path))


def _select_lines_with_file_name(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    # Spark percent-encodes file names but leaves literal plus signs, which must not be decoded as spaces.
    decoded_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    file_name = col("file_name") if "file_name" in text_df.columns else decoded_name
    return text_df.select(
        file_name.cast("string").alias("file_name"),
        col("value").alias("line_text"),
        *extra_cols
    )
