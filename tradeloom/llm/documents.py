"""Shared conventions and helpers for document operators.

A documents table has an integer ``doc_id`` and a ``text``. An operator returns one row per input row and adds its
results as columns, so empty input produces empty output. Other columns pass through unchanged, including nulls,
unless a result column of the same name overwrites them. A null text is treated as empty.

Ids may be null or duplicated. Rows with the same id and text are treated as one document and get the same results.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from tradeloom.scratch import materialize
from tradeloom.session import default_settings

WHITE_SPACE = " \t\n\v\f\r"

_STAGING_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Return a compact, non-null key named ``document`` that identifies a document in shuffles."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash. A 64-bit hash would have many collisions in a corpus of trillions of values."""
    return struct(
        xxhash64(lit(0), value).alias("high"), xxhash64(lit(1), value).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return transform(array(value), body)[0]


def add_struct_columns(documents: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the struct ``results`` as columns."""
    temp_column = _unused_column_name(documents)
    packed = documents.withColumn(temp_column, results)
    return packed.withColumns(
        {
            field: col(temp_column)[field]
            for field in packed.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_document_results(
    documents: DataFrame, results: DataFrame, build_columns: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` by document key and add the output of ``build_columns``, which receives null if unmatched."""
    temp_column = _unused_column_name(documents)
    # Compute the key before the join so that the texts are shuffled only if they are used downstream.
    keyed = documents.withColumn("doc_id", document_key())
    packed = results.select(struct("*").alias(temp_column))
    joined = keyed.join(packed, col("doc_id") == col(temp_column)["document"], "left")
    return add_struct_columns(
        joined.withColumn("doc_id", col("doc_id.doc_id")),
        build_columns(col(temp_column)),
    ).drop(temp_column)


def filter_documents(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows of the documents that satisfy ``condition`` after applying ``operator``."""
    return (
        operator(documents.select("doc_id", "text", struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


def select_distinct_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one unchanged row for each document whose ``document_key`` is in ``selected``."""
    key_column = _unused_column_name(documents)
    keys = selected.select(col("document").alias(key_column))
    return (
        documents.withColumn(key_column, document_key())
        .join(keys, key_column, "left_semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back, releasing its upstream shuffle files."""
    with default_settings(df.sparkSession, _STAGING_SETTINGS):
        return materialize(df, label)


def _unused_column_name(df: DataFrame) -> str:
    return "_" * max(map(len, df.columns)) + "results"
