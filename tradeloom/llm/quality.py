"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule is a labelling function that votes good, votes bad or abstains. Its accuracy is estimated from agreement
between rules across the corpus. No rule is a hard filter, so one outlier metric does not reject a good document.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from tradeloom.llm.documents import (
    join_document_results,
    document_key,
    filter_documents,
    stage_table,
    sanitize_text,
)
from tradeloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tradeloom.llm.text_measures import measures


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates over the metrics from ``measures``. The rule abstains if neither matches."""

    objects: str
    approves: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            when(expr(self.objects), BAD)
            .when(expr(self.approves), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "word_length": QualityRule(
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    "symbols": QualityRule("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "non_letters": QualityRule(
        "n_non_letters > 0.25 * word_chars", "n_non_letters < 0.1 * word_chars"
    ),
    "letterless_words": QualityRule(
        "n_letterless_words > 0.2 * n_words", "n_letterless_words < 0.05 * n_words"
    ),
    "capitals": QualityRule(
        "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    "mark_runs": QualityRule(
        "n_mark_runs > 0.2 * n_words", "n_mark_runs < 0.05 * n_words"
    ),
    "stop_words": QualityRule(
        "n_stop_words < 0.02 * n_words", "n_stop_words > 0.1 * n_words"
    ),
    "vocabulary": QualityRule(
        "n_distinct_words < 2 * sqrt(n_words)", "n_distinct_words > 3 * sqrt(n_words)"
    ),
    "repeated_passages": QualityRule(
        "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"
    ),
    "repeated_lines": QualityRule(
        "n_dup_lines > 0.3 * n_lines", "n_lines >= 3 AND n_dup_lines = 0"
    ),
    "line_ends": QualityRule(
        "n_ended_lines < 0.12 * n_lines", "n_ended_lines > 0.7 * n_lines"
    ),
}

# Hard filter for documents that are too short to score or too repetitive to use, regardless of other metrics.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = 0.5,
    base_failure: str = BASE_FAILURE,
) -> DataFrame:
    """Add the metrics from ``measures`` and the following quality columns to each document.

    - ``votes``: one vote per rule, in the order of ``rules``;
    - ``quality``: the posterior probability that the document is good;
    - ``base_failed``: whether the SQL predicate ``base_failure`` matches;
    - ``kept``: true if ``base_failed`` is false and ``quality`` is at least ``min_probability``.

    Null or empty texts have no words, so the default ``base_failure`` rejects them. Duplicate rows count once when
    fitting the label model and all receive the same result.
    Texts are never truncated, empty input gives empty output, and output columns overwrite columns of the same name.
    """
    metrics_df = documents.select(
        document_key(), measures(sanitize_text()).alias("measures")
    )
    metrics_df = (
        stage_table(metrics_df, "text-measures")
        .select("document", "measures.*")
        .dropDuplicates(["document"])
    )
    votes_df = metrics_df.withColumn(
        "votes", array(*(rule.vote() for rule in rules.values()))
    )
    model = fit_label_model(votes_df, len(rules))
    scored_df = votes_df.withColumns(
        {"quality": model.probability(col("votes")), "base_failed": expr(base_failure)}
    )
    scored_df = scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )
    return join_document_results(
        documents, scored_df, lambda result: result.dropFields("document")
    )


def drop_low_quality(documents: DataFrame, **kwargs: object) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, unchanged."""
    return filter_documents(documents, partial(score_quality, **kwargs), col("kept"))
