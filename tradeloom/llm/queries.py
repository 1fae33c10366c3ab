"""Predefined queries over a data directory. Each runs one operator on a table and summarizes the output per row."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, crc32, expr, length, sha2, size, transform
from tokenizers import Tokenizer

from tradeloom.llm.decontamination import mark_contamination
from tradeloom.llm.language_id import identify_languages, fit_language_model
from tradeloom.llm.line_dedup import drop_shared_lines
from tradeloom.llm.near_dedup import mark_near_duplicates
from tradeloom.llm.quality import score_quality
from tradeloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tradeloom.llm.sentence_pieces import round_trip_pieces
from tradeloom.llm.substring_dedup import remove_repeated_passages
from tradeloom.llm.token_files import read_token_files, write_token_files
from tradeloom.llm.word_tokens import encode_words
from tradeloom.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    marked_df = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_cols = _count("item_ids").alias("n_items"), _sha256(
        concat_ws(",", "item_ids")
    ).alias("items_sha256")
    return marked_df.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def digest_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's SentencePiece token ids and decoded text."""
    model_file = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return round_trip_pieces(
        read_table(spark, data_dir, "documents"), model_file, packed=True
    ).select(
        "doc_id",
        _packed_count("ids").alias("n_tokens"),
        _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def build_token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset and token id checksum."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_MODEL, tokenizer_dir))
    encoded_df = encode_words(
        read_table(spark, data_dir, "documents"), tokenizer, [END_OF_DOCUMENT]
    )
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(encoded_df, output_dir, tokenizer.get_vocab_size())
    summary_cols = _packed_count("ids").alias("n_tokens"), crc32("ids").alias(
        "ids_crc32"
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", *summary_cols
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the number of lines dropped as duplicates from smaller ids, and a digest of the rest."""
    deduplicated_df = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256")
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster at an 85% similarity threshold, and whether it is the representative."""
    marked_df = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), min_percent=85
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's secrets matching known patterns, and list all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        span_strings = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return concat_ws(",", span_strings)

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        _sha256(format_spans(filter_by_kind(*SECRET_PATTERNS))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with 20% of the documents held out."""
    is_held_out = crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic text metrics, whether it is kept, and the probability that it is good."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages of at least 200 bytes, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def _count(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _packed_count(ids_col: str) -> Column:
    return expr(f"length({ids_col}) DIV 4")


def _sha256(col: Column | str) -> Column:
    return sha2(col, 256)
