import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    generate_prose,
    words,
)
from tests.support.compare import get_executed_plan
from tradeloom.llm.arrays import strings_to_buffers, concat_ranges
from tradeloom.llm.prefix_free_parsing import PrefixFreeParser
from tradeloom.llm.queries import repeated_passages
from tradeloom.llm.substring_dedup import remove_repeated_passages
from tradeloom.session import default_settings


@st.composite
def repetitive_texts(draw):
    window_size = draw(st.integers(2, 40))
    motifs = draw(
        st.lists(st.text("ab\0", min_size=1, max_size=12), min_size=1, max_size=4)
    )
    texts = draw(
        st.lists(st.lists(st.sampled_from(motifs), max_size=15), min_size=1, max_size=4)
    )
    return window_size, [
        "".join(text).ljust(window_size, "b").encode() for text in texts
    ]


@given(repetitive_texts())
@settings(deadline=None, database=None, max_examples=200)
def test_suffix_array_matches_sorted_suffixes(case):
    window_size, texts = case
    data, offsets = strings_to_buffers(pa.array(texts))
    suffix_array = PrefixFreeParser(window_size).suffix_array(data, offsets)
    ends = offsets[np.searchsorted(offsets, suffix_array, "right")]
    suffixes = [
        data[start:end].tobytes() for start, end in zip(suffix_array, ends, strict=True)
    ]
    assert suffixes == sorted(
        text[pos:] for text in texts for pos in range(len(text) - window_size + 1)
    )


@given(repetitive_texts())
@settings(deadline=None, database=None)
def test_each_window_starts_in_one_phrase_and_equal_windows_share_trigger(case):
    window_size, texts = case
    text_indices, starts, counts, triggers = PrefixFreeParser(window_size).phrases(
        *strings_to_buffers(pa.array(texts))
    )
    positions = list(
        zip(np.repeat(text_indices, counts), concat_ranges(starts, counts), strict=True)
    )
    assert positions == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]
    windows = [texts[i][pos : pos + window_size] for i, pos in positions]
    assert len(set(zip(windows, np.repeat(triggers, counts), strict=True))) == len(
        set(windows)
    )


@pytest.mark.parametrize(
    ("min_bytes", "bucket_size"), [(200, 2048), (200, 3), (21, 10)]
)
def test_removed_spans_match_brute_force_regardless_of_bucket_size(
    table, min_bytes, bucket_size
):
    rng = random.Random(6)
    original = words(rng, 200)
    boilerplate = generate_prose(rng)
    texts = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(12)]
    excerpts = [
        boilerplate[rng.randrange(150) : -rng.randrange(1, 150)] for _ in range(20)
    ]
    texts += [
        generate_prose(rng, 1) + excerpt + generate_prose(rng, 1)
        for excerpt in excerpts
    ]
    texts += [
        2 * generate_prose(rng),
        "ab" * 100,
        "cd" * 101,
        "é" * 101,
        *EDGE_CASE_TEXTS,
    ]
    deduped_df = remove_repeated_passages(table(texts), min_bytes, bucket_size)
    assert collect_by_doc_id(
        deduped_df, "n_bytes", "removed_spans", "kept_bytes"
    ) == brute_force.repeated_passages(texts, min_bytes)


def test_matches_can_split_multibyte_characters_but_not_span_documents(table):
    rows = [
        (1, "xabcé"),
        (2, "yabcè"),
        (3, "12"),
        (4, "34"),
        (5, "1234"),
        (6, "twice"),
        (6, "twice"),
    ]
    kept_bytes = collect_by_doc_id(
        remove_repeated_passages(table(rows), min_bytes=4), "kept_bytes"
    )
    assert kept_bytes == [b"x\xa9", b"y\xa8", b"12", b"34", b"1234", b"", b""]


def test_long_repetition_is_removed_as_single_span(table):
    deduped_df = remove_repeated_passages(
        table(["<" + "the same few words " * 40_000 + ">"])
    )
    assert collect_by_doc_id(deduped_df, "removed_spans", "kept_bytes") == [
        ([(1, 760_001)], b"<>")
    ]


def test_texts_are_shuffled_only_once(spark, sample_dir):
    with default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_executed_plan(repeated_passages(spark, sample_dir))
    assert plan.count("documents.parquet") == 1
