"""Detect benchmark passages in training documents to prevent test set leakage."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tradeloom.llm.arrays import (
    flatten_lists,
    unflatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from tradeloom.llm.documents import (
    add_struct_columns,
    filter_documents,
    stage_table,
    sanitize_text,
)
from tradeloom.llm.lexicon import Lexicon
from tradeloom.llm.tasks import make_batch_udf, share
from tradeloom.llm.wu_manber import Patterns

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Search every document for word n-grams from the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds:

    - ``n_words``;
    - ``hit_words`` and ``n_hit``: the zero-based positions and the count of words covered by a match;
    - ``item_ids``: the ids of items with a matching n-gram, as sorted distinct strings;
    - ``contaminated``: whether there are matches and they cover at least ``min_percent`` of the words.

    A null or empty text has no words, so such a document is clean and such an item matches nothing. An item with a null
    id produces hits but is not listed. Duplicate items have no effect, and each document row is evaluated independently.
    Texts are never truncated, empty input produces empty output, and results overwrite columns of the same name.

    The documents are not shuffled. The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item,
    and each block requires one pass over the documents.
    """
    marked = documents.withColumns(
        {"hit_words": array().cast("array<int>"), "item_ids": array()}
    )
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        marked = _add_hits(
            stage_table(marked, "hits") if block_index else marked,
            _Searcher(block, window_words),
        )
    n_hit = size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    return marked.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination`` and return the rest unchanged."""
    return filter_documents(
        documents,
        partial(mark_contamination, benchmark=benchmark, **settings),
        ~col("contaminated"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into one or more blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    items = items.withColumn("size", octet_length(concat_ws(" ", "item_id", "text")))
    total_bytes, max_item_bytes = (
        value or 0 for value in items.agg(F.sum("size"), F.max("size")).first()
    )
    block_count = max(1, math.ceil(total_bytes / block_bytes))
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(block_count))
        if (
            items.groupBy(block_id)
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > block_bytes + max_item_bytes)
            .isEmpty()
        ):
            return (
                items.filter(block_id == block_index).toArrow()
                for block_index in range(block_count)
            )
        block_count += math.ceil(block_count / 4)


def _add_hits(documents: DataFrame, searcher: "_Searcher") -> DataFrame:
    spark = documents.sparkSession
    broadcast_searcher = share(spark, searcher)
    hits = make_batch_udf(
        spark, lambda texts: broadcast_searcher.value.hits(texts), _HITS_SCHEMA
    )(sanitize_text())
    merged = (
        sort_array(array_union(hits[name], name)).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return add_struct_columns(
        documents, struct(hits["n_words"].alias("n_words"), *merged)
    )


class _Searcher:
    """Benchmark n-gram matcher. Each length has its own Wu-Manber tables, so short items do not shorten all shifts."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words, offsets = _words(items["text"].combine_chunks())
        words = words.dictionary_encode()
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = Lexicon(words.dictionary)
        self._patterns = []
        word_ids = words.indices.to_numpy()
        word_counts = np.diff(offsets)
        ngram_lengths = np.minimum(word_counts, window_words)
        for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            item_indices = np.flatnonzero(ngram_lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            self._patterns.append(
                Patterns(
                    word_ids,
                    concat_ranges(offsets[item_indices], ngram_counts),
                    np.repeat(item_indices, ngram_counts),
                    length,
                )
            )

    def hits(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = _words(texts)
        word_ids = self._vocabulary.find(words)
        is_hit = np.zeros(len(words), bool)
        item_ids = [set() for _ in range(len(texts))]
        for patterns in self._patterns:
            starts, pattern_ids = patterns.search(word_ids, offsets)
            for offset in range(patterns.length):
                is_hit[starts + offset] = True
            match_offsets = np.searchsorted(starts, offsets)
            for text_index in np.flatnonzero(np.diff(match_offsets)):
                item_indices = patterns.labels(
                    np.unique(
                        pattern_ids[
                            match_offsets[text_index] : match_offsets[text_index + 1]
                        ]
                    )
                )
                item_ids[text_index].update(
                    self._item_ids.take(np.unique(item_indices)).drop_null().to_pylist()
                )
        hit_offsets = lengths_to_offsets(is_hit)[offsets]
        positions = (
            np.flatnonzero(is_hit) - offsets[parent_indices(hit_offsets)]
        ).astype(np.int32)
        columns = (
            np.diff(offsets),
            unflatten_lists(positions, hit_offsets),
            pa.array(item_ids, pa.list_(pa.string())),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten_lists(split_words(texts, _SEPARATORS, lower=True))
