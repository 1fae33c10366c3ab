"""Contract tests shared by all document operators."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpora import generate_prose
from tradeloom.llm.decontamination import mark_contamination
from tradeloom.llm.language_id import identify_languages, fit_language_model
from tradeloom.llm.line_dedup import drop_shared_lines
from tradeloom.llm.near_dedup import mark_near_duplicates
from tradeloom.llm.quality import score_quality
from tradeloom.llm.queries import PIECE_MODEL, WORD_MODEL, get_tokenizer_path
from tradeloom.llm.secret_scan import scan_secrets
from tradeloom.llm.sentence_pieces import encode_pieces
from tradeloom.llm.substring_dedup import remove_repeated_passages
from tradeloom.llm.word_tokens import encode_words

OPERATORS = {
    "n_hit": lambda df: mark_contamination(
        df, df.select(col("doc_id").alias("item_id"), "text")
    ),
    "ids": lambda df: encode_words(
        encode_pieces(df, get_tokenizer_path(PIECE_MODEL)).filter("size(ids) >= 2"),
        Tokenizer.from_file(get_tokenizer_path(WORD_MODEL)),
    ),
    "kept_text": drop_shared_lines,
    "component_id": mark_near_duplicates,
    "secrets": scan_secrets,
    "score": lambda df: identify_languages(
        df, fit_language_model(df.withColumn("lang", lit("en")))
    ),
    "quality": score_quality,
    "kept_bytes": remove_repeated_passages,
}

INTERNAL_COLUMN_NAMES = [
    "document",
    "row",
    "node",
    "key",
    "count",
    "size",
    "start",
    "position",
    "results",
    "_results",
    "a.b",
]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(table, result):
    output_df = OPERATORS[result](table([]))
    assert result in output_df.columns
    assert output_df.collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_rows_and_passthrough_columns(table, result):
    first_text = generate_prose(random.Random(1))
    second_text = generate_prose(random.Random(2))
    rows = [
        (1, first_text),
        (1, first_text),
        (1, second_text),
        (None, first_text),
        (None, None),
        (None, None),
        (2, None),
        (-3, ""),
    ]
    extra_columns = {name: lit(name) for name in INTERNAL_COLUMN_NAMES} | {
        "source": lit(None),
        result.upper(): lit("old"),
    }

    output_rows = OPERATORS[result](table(rows).withColumns(extra_columns)).collect()

    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(rows)
    assert all(
        row[name] == name for row in output_rows for name in INTERNAL_COLUMN_NAMES
    )
    assert all(
        row[result] != "old" and result.upper() not in row and row.source is None
        for row in output_rows
    )
    duplicates = [
        row for row in output_rows if (row.doc_id, row.text) == (1, first_text)
    ]
    assert duplicates[0] == duplicates[1]


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte (0xFF).
    corrupted_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF0A62' AS STRING) AS text")
    assert drop_shared_lines(corrupted_df).first().kept_text == "a�\nb"
    assert scan_secrets(corrupted_df).select("secrets").first().secrets == []


def test_tokenizer_path_uses_given_or_default_directory():
    assert get_tokenizer_path("a.model", "/models") == "/models/a.model"
    assert get_tokenizer_path("a.model").startswith(os.environ["TOKENIZER_DIR"])
