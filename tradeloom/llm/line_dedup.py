"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and license notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
)

from tradeloom.llm.documents import (
    WHITE_SPACE,
    join_document_results,
    fingerprint,
    document_key,
    let,
    stage_table,
    sanitize_text,
)
from tradeloom.operators.joins import lookup_join


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Add ``kept_text`` (the text with shared lines removed), ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing ASCII letters.
    A line of at least ``min_length`` characters that appears under at least ``min_documents`` ids is kept only for the
    smallest id, which retains all its occurrences. The remaining lines keep their original order and content.

    A null or empty text counts as one empty line. Rows with the same id count as one document, so duplicate rows do
    not cause lines to be dropped. Null ids are treated as a single id that sorts last.
    Texts are never truncated, empty input gives empty output, and output columns overwrite columns of the same name.
    """
    occurrences = stage_table(_hash_lines(documents, min_length), "lines")
    line_doc_pairs = occurrences.select("key", "document.doc_id").distinct()
    line_stats = line_doc_pairs.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("owner")
    )
    dropped_lines = (
        lookup_join(
            occurrences,
            line_stats.filter(col("holders") >= min_documents),
            ["key"],
            "inner",
        )
        .filter(~col("document.doc_id").eqNullSafe(col("owner")))
        .groupBy("document")
        .agg(collect_set("position").alias("positions"))
    )
    return join_document_results(
        documents,
        dropped_lines,
        lambda result: _reassemble(coalesce(result["positions"], array())),
    )


def _split_lines() -> Column:
    return split(sanitize_text(), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    lines = documents.select(document_key(), _split_lines().alias("lines"))
    stripped = transform("lines", lambda line: btrim(line, lit(WHITE_SPACE)))
    return (
        lines.select("document", posexplode(stripped).alias("position", "line"))
        .filter(length("line") >= min_length)
        .withColumn("line", translate("line", ascii_uppercase, ascii_lowercase))
        .select("document", "position", fingerprint("line").alias("key"))
    )


def _reassemble(dropped_positions: Column) -> Column:
    def build_output(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return struct(
            size(lines).cast("long").alias("n_lines"),
            size(dropped_positions).cast("long").alias("n_dropped"),
            concat_ws(
                "\n", transform(kept_positions, lambda position: lines[position])
            ).alias("kept_text"),
        )

    return let(_split_lines(), build_output)
