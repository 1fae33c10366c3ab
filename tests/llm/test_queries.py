"""Tests for the built-in report queries against the sample tables."""

import re
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.corpora import collect_by_doc_id, run_corpus_sql
from tests.support.compare import assert_same_rows, get_reference_sql
from tradeloom.llm import queries


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def results(report_df):
    return collect_by_doc_id(report_df, *report_df.columns[1:])


@pytest.fixture(scope="module")
def larger_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.mark.parametrize(
    "report", [queries.benchmark_contamination, queries.shared_lines]
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    result_df = report(spark, sample_dir)
    expected = run_corpus_sql(get_reference_sql(report), sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_sentencepiece_round_trip(spark, sample_dir, sample_texts):
    model = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = model.encode(list(sample_texts.values()), add_bos=True, add_eos=True)
    expected = [
        (len(ids), digest(packed(ids)), digest(model.decode(ids))) for ids in encoded
    ]
    assert results(queries.digest_piece_round_trip(spark, sample_dir)) == expected


def test_token_file_index(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_MODEL))
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in sample_texts.values()
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (start, len(ids), crc32(packed(ids)))
        for start, ids in zip(starts, encoded, strict=False)
    ]
    assert results(queries.build_token_file_index(spark, sample_dir)) == expected


def test_near_duplicate_groups(spark, sample_dir, sample_texts):
    doc_ids = list(sample_texts)
    groups = brute_force.find_near_duplicates(sample_texts.values(), 85)
    expected = [
        (size, doc_ids[root], root == i) for i, (size, root) in enumerate(groups)
    ]
    assert results(queries.find_near_duplicate_groups(spark, sample_dir)) == expected


def test_repeated_passages(spark, sample_dir, sample_texts):
    deduped = brute_force.repeated_passages(sample_texts.values(), 200)
    expected = [
        (size, size - len(kept_bytes), len(spans), digest(kept_bytes))
        for size, spans, kept_bytes in deduped
    ]
    assert results(queries.repeated_passages(spark, sample_dir)) == expected


def test_secret_spans(spark, larger_dir):
    texts = collect_by_doc_id(
        queries.read_table(spark, larger_dir, "documents"), "text"
    )
    report_rows = results(queries.find_secret_spans(spark, larger_dir))
    for text, (*counts, base_sha256, spans) in zip(texts, report_rows, strict=True):
        pattern_spans = ",".join(
            ":".join(map(str, secret))
            for secret in brute_force.find_pattern_secrets(text)
        )
        assert (counts, base_sha256) == (
            [pattern_spans.count(kind) for kind in ("assign", "access", "hex")],
            digest(pattern_spans),
        )
        assert re.sub(r",?entropy_\w+:\d+:\d+", "", spans).lstrip(",") == pattern_spans
        assert bool(spans) == bool(pattern_spans)


def test_language_id_accuracy_on_held_out_documents(spark, larger_dir):
    predictions_df = queries.predict_languages(spark, larger_dir)
    rows = predictions_df.join(
        queries.read_table(spark, larger_dir, "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_quality_predictions_agree_with_unseen_labels(spark, larger_dir):
    labels_df = queries.read_table(spark, larger_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    rows = (
        queries.assess_document_quality(spark, larger_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.label and not row.base_failed]) > 0.99
    )
    assert np.mean([row.kept for row in rows if not row.label]) < 0.05
