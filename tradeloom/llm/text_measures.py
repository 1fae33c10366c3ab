"""Text quality metrics, computed over the full text with built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tradeloom.llm.documents import let

REPEAT_NGRAM_SIZE = 8

# Common English, German, French and Spanish stop words.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit"),
    *("de", "la", "le", "et", "les", "des", "en", "un"),
    *("que", "el", "y", "los", "del", "se"),
)

# In Java regexes, \s matches exactly the ASCII whitespace characters.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^a-z\s\p{L}\p{M}]",
    "n_mark_runs": r"[!-/:-@\[-`{-~]{2,}",
    "n_letterless_words": r"(?<!\S)[^a-z\s\p{L}]++(?!\S)",
}
_SENTENCE_ENDS = list(".!?\"'”。！？")


def measures(text: Column) -> Column:
    """Return a struct of text quality counts. Words are split on ASCII whitespace, and blank lines are ignored.

    - ``n_words``, ``word_chars`` (code points in words), ``n_distinct_words`` and ``n_stop_words``;
    - ``n_repeat_words``: words covered by an 8-gram that repeats within the text, including its first occurrence;
    - ``n_lines``, ``n_dup_lines`` (duplicates of earlier lines) and ``n_ended_lines`` (with terminal punctuation);
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``, ``n_mark_runs`` (such as ``!!``) and ``n_letterless_words``.
    """

    def compute_counts(tokenized: Column) -> Column:
        text = tokenized["text"]
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(*STOP_WORDS))),
            "n_repeat_words": let(_hash_ngrams(words), _count_repeated_ngram_words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_ended_lines": size(F.filter(lines, _ends_sentence)),
        } | {
            name: regexp_count(text, lit(pattern))
            for name, pattern in _PATTERNS.items()
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        struct(text.alias("text"), words.alias("words"), lines.alias("lines")),
        compute_counts,
    )


def _ends_sentence(line: Column) -> Column:
    return right(rtrim(replace(line, lit("\r"))), lit(1)).isin(_SENTENCE_ENDS)


def _hash_ngrams(words: Column) -> Column:
    def hash_windows(word_hashes: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(word_hashes) - REPEAT_NGRAM_SIZE + 1, lit(1))
        )
        return transform(
            starts,
            lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_NGRAM_SIZE)),
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_windows)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, given the n-gram hashes in ``windows``.

    Sorting by hash makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        windows,
        lambda ngram_hash, start: struct(
            ngram_hash.alias("hash"), start.alias("start")
        ),
    )
    n_repeat_words = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(
        size(array_distinct(windows)) < size(windows), n_repeat_words
    ).otherwise(0)
