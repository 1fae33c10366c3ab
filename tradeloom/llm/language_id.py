"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al., 2016)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tradeloom.llm.arrays import (
    strings_to_buffers,
    flatten_lists,
    parent_indices,
    concat_ranges,
    hash_spans,
    split_words,
    hash_strings,
)
from tradeloom.llm.documents import add_struct_columns, stage_table, sanitize_text
from tradeloom.llm.lexicon import select_most_frequent
from tradeloom.llm.tasks import make_batch_udf, map_batches, share
from tradeloom.operators.joins import lookup_join

UNDETERMINED = "und"

# Features of order n are character n-grams; this order is reserved for whole words.
_WORD_FEATURE_ORDER = 0

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


@dataclass(frozen=True)
class LanguageModel:
    """Log relative frequencies by hashed feature (rows) and language (columns)."""

    languages: list[str]
    features: pd.Index
    log_frequencies: np.ndarray
    longest_gram: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words, offsets = _words(texts)
            words = words.dictionary_encode()
            word_scores = self._word_scores(words.dictionary)
            means = _group_means(
                word_scores,
                words.indices.to_numpy(),
                parent_indices(offsets),
                len(texts),
            )
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            lang_indices[has_letters] = means.argmax(axis=1)[has_letters]
            scores[has_letters] = (
                1
                / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)[
                    has_letters
                ]
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order in (_WORD_FEATURE_ORDER, *range(self.longest_gram, 0, -1)):
            features, word_indices = _hash_features(words.take(unscored), order)
            rows = self.features.get_indexer(features)
            rows, word_indices = rows[rows >= 0], word_indices[rows >= 0]
            scores[unscored] = _group_means(
                self.log_frequencies, rows, word_indices, len(unscored)
            )
            unscored = np.delete(unscored, word_indices)
        return scores


def fit_language_model(
    labelled_df: DataFrame, max_ngram_length: int = 4, model_bytes: int = 32 * 2**20
) -> LanguageModel:
    """Fit a model from word and n-gram counts in the ``text`` of rows with a non-null ``lang``.

    Words are lowercased runs of letters and marks, padded with a space on each side for n-gram extraction. Duplicate
    rows are counted. The model is broadcast, so it is pruned to the features with the highest relative frequency that
    fit in ``model_bytes``; pruned words back off to n-grams, like out-of-vocabulary words. A feature missing from a
    language is assigned a frequency lower than that of any retained feature.
    """
    texts = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).where("lang IS NOT NULL")
    counts = stage_table(
        _count_features(_count_words(texts), max_ngram_length), "language-features"
    )
    totals = stage_table(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total")),
        "language-totals",
    )
    languages = sorted(
        row.lang for row in totals.where(col("order") == _WORD_FEATURE_ORDER).collect()
    )

    frequency = (col("count") / col("total")).alias("frequency")
    entries = lookup_join(counts, totals, ["lang", "order"]).select(
        "lang", "feature", frequency
    )
    top_entries = select_most_frequent(
        entries, col("frequency"), lit(24 + 4 * len(languages)), model_bytes
    ).toArrow()

    rows, features = pd.factorize(top_entries["feature"].to_numpy())
    log_frequencies = np.log(top_entries["frequency"].to_numpy())
    matrix = np.full(
        (len(features), len(languages)), log_frequencies.min(initial=0) - 1, np.float32
    )
    matrix[
        rows,
        pc.index_in(top_entries["lang"], pa.array(languages, pa.string())).to_numpy(),
    ] = log_frequencies
    return LanguageModel(languages, pd.Index(features), matrix, max_ngram_length)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean word score, and ``score``, its softmax probability.

    In-vocabulary words are scored by log frequency. Other words back off to the mean score of their known n-grams, at
    the highest order with any match. Rows are classified independently, using only the text. Ties are broken by
    language name in ascending order. Null texts and texts without letters get ``und`` with a score of 0, as do all
    texts if the model is empty.
    Texts are never truncated, empty input gives empty output, and output columns overwrite columns of the same name.
    """
    spark = documents.sparkSession
    broadcast_model = share(spark, model)
    predict_udf = make_batch_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return add_struct_columns(documents, predict_udf(sanitize_text()))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            words, counts = _words(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "word": words, "count": counts}
            )

    partial_counts = map_batches(
        texts, count_per_batch, "lang string, word binary, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _count_features(word_counts: DataFrame, max_ngram_length: int) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            for order in range(max_ngram_length + 1):
                features, word_indices = _hash_features(batch["word"], order)
                codes, unique_features = pd.factorize(features)
                counts = np.bincount(
                    codes, batch["count"].to_numpy()[word_indices]
                ).astype(np.int64)
                key_columns = {
                    "lang": pa.repeat(lang, len(counts)),
                    "order": pa.repeat(order, len(counts)),
                }
                yield pa.record_batch(
                    key_columns | {"feature": unique_features, "count": counts}
                )

    partial_counts = map_batches(
        word_counts,
        count_per_batch,
        "lang string, order long, feature long, count long",
    )
    return partial_counts.groupBy("lang", "order", "feature").agg(
        F.sum("count").alias("count")
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    letters_and_ascii = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]+", " "
    )
    return flatten_lists(split_words(letters_and_ascii, _SEPARATORS))


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of the given order and the index of each feature's source word."""
    if order == _WORD_FEATURE_ORDER:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b" ", b"")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(word_starts) - order + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], ngram_counts)
    hashes = hash_spans(
        data, char_offsets[ngram_starts], char_offsets[ngram_starts + order], seed=order
    )
    return hashes.view(np.int64), np.repeat(np.arange(len(words)), ngram_counts)


def _group_means(
    matrix: np.ndarray, rows: np.ndarray, group_ids: np.ndarray, group_count: int
) -> np.ndarray:
    """Average the selected ``rows`` of ``matrix`` by group, returning zeros for empty groups."""
    sums = np.column_stack(
        [np.bincount(group_ids, column[rows], group_count) for column in matrix.T]
    )
    return sums / np.maximum(np.bincount(group_ids, minlength=group_count), 1)[:, None]
