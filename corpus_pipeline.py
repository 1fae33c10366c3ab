"""Pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output and the data directory, which contains the
``benchmark`` table. All stages but the last preserve the input columns. Every stage accepts empty input, nulls in any
column, duplicate rows and extra columns of any name; see the operators' docstrings for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, size, struct, when

from tradeloom.llm.decontamination import drop_contaminated
from tradeloom.llm.documents import WHITE_SPACE, stage_table, sanitize_text
from tradeloom.llm.line_dedup import drop_shared_lines
from tradeloom.llm.near_dedup import drop_near_duplicates
from tradeloom.llm.quality import drop_low_quality
from tradeloom.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from tradeloom.llm.sentence_pieces import round_trip_pieces


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared across documents and update ``n_chars`` where the text changes.

    Documents left blank by this, such as exact duplicates, are dropped. No later stage could match a blank text to
    the original, so it would become an empty training example. Rows with no lines removed are always kept.
    """
    row = col("row")
    is_unchanged = col("n_dropped") == 0
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    # Clear the text inside the struct to avoid shuffling it twice.
    deduplicated = drop_shared_lines(
        packed.withColumn("row", row.withField("text", lit("")))
    )
    original_row = row.withField("text", col("text"))
    updated_row = row.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    retained = deduplicated.filter(
        (btrim("kept_text", lit(WHITE_SPACE)) != "") | is_unchanged
    )
    return retained.select(
        when(is_unchanged, original_row).otherwise(updated_row).alias("row")
    ).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% overlap in five-word shingles), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, min_percent=80, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` for each row, including BOS and EOS tokens.

    ``lossless`` indicates whether decoding the ids reproduces the text exactly. Null text is treated as empty.
    """
    return round_trip_pieces(docs, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text()).alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_table(stage_fn(spark, docs, sf_dir), name)
    return docs
