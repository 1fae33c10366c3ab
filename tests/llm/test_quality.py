import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import array, inline

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, generate_prose, words
from tests.support.compare import get_executed_plan
from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.label_model import BAD, fit_label_model
from tradeloom.llm.quality import drop_low_quality, score_quality
from tradeloom.llm.text_measures import measures


def generate_corrupted_texts(rng):
    """Generate three kinds of deliberately corrupted synthetic text."""
    return [
        " | ".join(words(rng, 80)),
        "!! ".join(words(rng, 80)).upper(),
        "$$$ ".join(words(rng, 80)),
    ]


def test_base_counts_match_brute_force_without_python_udfs(table):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "#\n", "b\t"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    metrics_df = table(texts).select("doc_id", inline(array(measures(sanitize_text()))))
    counts = collect_by_doc_id(
        metrics_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == [brute_force.compute_base_counts(text) for text in texts]
    assert not re.search("EvalPython|MapIn", get_executed_plan(metrics_df))


def test_rejects_corrupted_text_but_tolerates_single_bad_vote(table):
    rng = random.Random(10)
    clean_texts = [generate_prose(rng) for _ in range(200)] + [
        generate_prose(rng).replace(".", "") for _ in range(20)
    ]
    texts = clean_texts + [
        text for _ in range(10) for text in generate_corrupted_texts(rng)
    ]
    results = collect_by_doc_id(
        score_quality(table(texts)), "kept", "base_failed", "votes"
    )
    assert [result[:2] for result in results] == [(True, False)] * 220 + [
        (False, False)
    ] * 30
    assert all(BAD in votes for _, _, votes in results[200:])


def test_drops_only_base_check_failures_from_clean_corpus(table):
    rng = random.Random(11)
    texts = [
        generate_prose(rng, 1, 20),
        *(generate_prose(rng, lines) for lines in range(2, 40)),
    ]
    filtered_df = drop_low_quality(
        table([*texts, generate_prose(rng, 1, 19), 2 * generate_prose(rng), None])
    )
    assert filtered_df.columns == ["doc_id", "text"]
    assert collect_by_doc_id(filtered_df, "text") == texts


def test_expectation_maximisation_recovers_true_accuracies(spark):
    rng = np.random.default_rng(12)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.6])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.4, 0.6])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)

    model = fit_label_model(
        spark.createDataFrame([(row,) for row in votes.tolist()], "votes array<int>"), 5
    )

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
