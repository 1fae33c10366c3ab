"""Jobs that validate incoming trade files and load them directly, bypassing the topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tradeloom.operators.joins import lookup_join
from tradeloom.operators.parsing import parse_file_lines, split_file_lines
from tradeloom.operators.quality import TRADE_SUITE, Check, find_failed_values
from tradeloom.schemas import BOOLEAN, STRING, TRADES, schema
from tradeloom.streaming.runner import Runner

LOADED_LINES_SCHEMA = schema(*schema(file_name=STRING), *TRADES, malformed=BOOLEAN)


def validate_lines(lines: DataFrame, suite: Sequence[Check] = TRADE_SUITE) -> DataFrame:
    """Run the data quality checks on each file separately and return every failure with its line number and value."""
    return find_failed_values(
        split_file_lines(lines), ["file_name"], ["line_no"], suite
    )


def summarize_file_validation(lines: DataFrame, failures: DataFrame) -> DataFrame:
    """Return each file's count of ``failures`` from :func:`validate_lines` and whether it ``passed``."""
    failure_counts = failures.groupBy("file_name").agg(count("*").alias("failures"))
    summary = lookup_join(
        lines.select("file_name").distinct(), failure_counts, ["file_name"]
    ).fillna(0, ["failures"])
    return summary.withColumn("passed", col("failures") == 0)


def load_lines(lines: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append new files from ``stream_trade_files`` to a typed table and return the table.

    The checkpoint tracks which files have been loaded, so a rerun appends only new ones.
    """
    spark = lines.sparkSession
    parsed_df = parse_file_lines(lines).select(*LOADED_LINES_SCHEMA.names)
    Runner(spark, checkpoint).append(
        "trade_files", parsed_df, table_path
    ).awaitTermination()
    return spark.read.schema(LOADED_LINES_SCHEMA).parquet(table_path)
