import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tradeloom.llm import arrays
from tradeloom.llm.lexicon import Lexicon, select_most_frequent

STRINGS = st.lists(st.text("aB é\n\0", max_size=20).map(str.encode), max_size=8)


@given(STRINGS)
@settings(deadline=None, database=None)
def test_split_words_respects_text_boundaries(texts):
    sliced = pa.array([b"before", *texts], pa.binary())[1:]
    expected = [re.findall(rb"[^ \n]+", text.lower()) for text in texts]
    assert arrays.split_words(sliced, b" \n", lower=True).to_pylist() == expected


@given(STRINGS, STRINGS)
@settings(deadline=None, database=None)
def test_lexicon_finds_only_exact_matches(entries, queries):
    entries = list(dict.fromkeys(entries))
    indices = Lexicon(pa.array(entries, pa.binary())).find(
        pa.array(queries + entries, pa.binary())
    )
    assert indices.tolist() == [
        entries.index(string) if string in entries else -1
        for string in queries + entries
    ]


def test_hashes_distinguish_trailing_zeros_and_swapped_blocks():
    strings = [
        b"",
        b"\0",
        b"\0" * 8,
        b"\0" * 9,
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
    ]
    assert len(set(arrays.hash_strings(pa.array(strings)))) == len(strings)


def test_flatten_treats_null_lists_as_empty_and_skips_null_elements():
    elements, offsets = arrays.flatten_lists(
        pa.array([[1, None], None, [], [None, 2, 3]])
    )
    assert arrays.unflatten_lists(elements, offsets).to_pylist() == [
        [1],
        [],
        [],
        [2, 3],
    ]


def test_oversized_item_gets_its_own_batch():
    batches = arrays.batch_slices(
        arrays.lengths_to_offsets(np.array([2, 2, 9, 0, 1, 3, 1])), 4
    )
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_select_most_frequent_respects_size_budget(spark):
    entries_df = spark.createDataFrame(
        [(100, 5), (10, 3), (10, 3), (1, 1)], "frequency long, size long"
    )
    counts = [
        select_most_frequent(entries_df, col("frequency"), col("size"), budget).count()
        for budget in (4, 10, 11, 12)
    ]
    assert counts == [0, 1, 3, 4]
