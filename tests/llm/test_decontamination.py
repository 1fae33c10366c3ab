import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, words
from tradeloom.llm.arrays import lengths_to_offsets
from tradeloom.llm.decontamination import drop_contaminated, mark_contamination
from tradeloom.llm.wu_manber import Patterns


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


@given(st.integers(1, 14), st.integers(0, 10**6))
@settings(deadline=None, database=None)
def test_search_finds_all_matches_over_small_alphabet(length, seed):
    rng = np.random.default_rng(seed)
    pattern_tokens = rng.integers(0, 2, length + 5)
    offsets = lengths_to_offsets(rng.integers(0, 700, 3))
    text = rng.choice([-1, 0, 1], offsets[-1], p=[0.02, 0.49, 0.49])
    starts, _ = Patterns(pattern_tokens, np.arange(6), np.arange(6), length).search(
        text, offsets
    )
    patterns = brute_force.sliding_windows(pattern_tokens.tolist(), length)
    candidates = [
        pos
        for start, end in zip(offsets, offsets[1:], strict=False)
        for pos in range(start, end - length + 1)
    ]
    assert starts.tolist() == [
        pos for pos in candidates if text[pos : pos + length].tolist() in patterns
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_hits_match_brute_force_regardless_of_block_size(table, items, block_bytes):
    rng = random.Random(3)
    passages = [words(rng, count) for count in (30, 13, 12, 40, 2)]
    rows = [(i * 5, " ".join(passage)) for i, passage in enumerate(passages)]
    rows += [
        rows[0],
        (7, rows[1][1]),
        (8, None),
        (9, "?!"),
        (None, "inner and"),
        (11, "ÉCOLE"),
        (12, "again " * 20),
    ]
    excerpts = [
        passage[start:end]
        for passage in passages
        for start, end in [(0, None), (1, None), (3, 17), (0, -1)]
    ]
    texts = [
        ", ".join(words(rng, 9) + excerpt + words(rng, 5)).replace("ba", "BA")
        for excerpt in excerpts
    ] + EDGE_CASE_TEXTS

    marked_df = mark_contamination(table(texts), items(rows), block_bytes=block_bytes)

    assert collect_by_doc_id(
        marked_df, "n_words", "hit_words", "item_ids"
    ) == brute_force.find_contamination(texts, rows)


def test_drops_documents_at_five_percent_word_overlap(table, items):
    texts = ["answer" + " filler" * 19, "answer" + " filler" * 20, "", None]
    clean_df = drop_contaminated(table(texts), items([(1, "Answer")]))
    assert clean_df.columns == ["doc_id", "text"]
    assert collect_by_doc_id(clean_df, "text") == texts[1:]


def test_empty_benchmark_produces_no_hits(table, items):
    assert collect_by_doc_id(
        mark_contamination(table(["two words"]), items([])),
        "n_words",
        "n_hit",
        "item_ids",
    ) == [(2, 0, [])]
