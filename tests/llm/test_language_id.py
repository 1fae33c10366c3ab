import math

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id
from tradeloom.llm.language_id import identify_languages, fit_language_model

# Training data for two synthetic languages.
LABELLED = [("aa", "kata kata kata tak mumu"), ("uu", "mumu mumu mumu ümlu kata")]
UNUSABLE = [("aa", None), (None, "zzz"), ("no", "1")]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(LABELLED + UNUSABLE, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_known_words_are_scored_by_frequency(table, model):
    predictions = collect_by_doc_id(
        identify_languages(table(["KATA!", "mumu—mumu, kata"]), model),
        "lang_pred",
        "score",
    )
    assert model.languages == ["aa", "uu"]
    assert predictions == [
        ("aa", pytest.approx(0.75)),
        ("uu", pytest.approx(1 / (1 + math.exp(-math.log(3) / 3)))),
    ]


def test_unseen_words_back_off_to_shorter_ngrams(table, model):
    assert (
        collect_by_doc_id(
            identify_languages(table(["takz", "zmluz", "ztaz", "zÜz"]), model),
            "lang_pred",
        )
        == ["aa", "uu"] * 2
    )


def test_ties_resolve_to_first_language_and_full_text_is_scored(table, model):
    texts = ["kata mumu", "kata " * 5000 + "mumu " * 5001]
    assert collect_by_doc_id(identify_languages(table(texts), model), "lang_pred") == [
        "aa",
        "uu",
    ]


def test_only_texts_without_letters_are_undetermined(table, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 € 😀", "́"]
    predictions = collect_by_doc_id(
        identify_languages(table(texts), model), "lang_pred", "score"
    )
    for text, (lang, score) in zip(texts, predictions, strict=True):
        assert (
            (lang != "und") == (0.5 <= score <= 1) == any(map(str.isalpha, text or ""))
        )


def test_model_respects_size_limit(labelled, model):
    small_model = fit_language_model(labelled, model_bytes=1000)
    assert 0 < small_model.log_frequencies.nbytes + small_model.features.nbytes <= 1000
    assert len(small_model.features) < len(model.features)


def test_model_without_training_words_predicts_undetermined(table, labelled):
    model = fit_language_model(labelled.filter("lang = 'no'"))
    assert collect_by_doc_id(
        identify_languages(table(["kata"]), model), "lang_pred", "score"
    ) == [("und", 0.0)]
