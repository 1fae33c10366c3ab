"""Learn weights for rule votes from unlabeled data using expectation-maximization (based on Dawid and Skene, 1979)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting needs only the document count per vote combination, and there are at most 3 ** rules combinations.
MAX_RULES = 12

# Priors for the class balance and the rule accuracies, and their weight as a pseudocount of documents.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions.

    The two accuracies differ widely, because a rule that detects one type of low-quality text passes all other types.
    """

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_log_odds, good_weights, bad_weights = self._log_odds()
        log_odds = lit(prior_log_odds)
        for rule_index, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
        ):
            log_odds += (
                when(votes[rule_index] == GOOD, good_weight)
                .when(votes[rule_index] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and the log-likelihood ratios of each rule's ``GOOD`` and ``BAD`` votes."""
        accuracy_on_good = np.array(self.accuracy_on_good)
        accuracy_on_bad = np.array(self.accuracy_on_bad)
        prior_log_odds = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior_log_odds,
            np.log(accuracy_on_good / (1 - accuracy_on_bad)),
            np.log((1 - accuracy_on_good) / accuracy_on_bad),
        )


def fit_label_model(df: DataFrame, rule_count: int, max_steps: int = 200) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column. Each rule is constrained to be no worse than chance."""
    if rule_count > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    vote_counts = sorted(df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in vote_counts]).reshape(
        len(vote_counts), rule_count
    )
    counts = np.array([row["count"] for row in vote_counts], float)
    good_votes = votes == GOOD
    bad_votes = votes == BAD

    p_good = np.clip(1 - bad_votes.sum(axis=1) / 2, 0, 1)
    for _ in range(max_steps):
        model = _maximize_likelihood(
            counts * p_good, counts * (1 - p_good), good_votes, bad_votes
        )
        prior_log_odds, good_weights, bad_weights = model._log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1
            + np.exp(
                -(prior_log_odds + good_votes @ good_weights + bad_votes @ bad_weights)
            )
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def _maximize_likelihood(
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    good_votes: np.ndarray,
    bad_votes: np.ndarray,
) -> LabelModel:
    """Run the M-step: fit the model to the expected good and bad document counts per vote combination."""

    def smoothed_ratio(
        count: np.ndarray, total: np.ndarray, prior: float
    ) -> np.ndarray:
        return (count + prior * _PRIOR_WEIGHT) / (total + _PRIOR_WEIGHT)

    voted = good_votes | bad_votes
    accuracy_on_good = smoothed_ratio(
        good_counts @ good_votes, good_counts @ voted, _PRIOR_ON_GOOD
    )
    accuracy_on_bad = np.maximum(
        smoothed_ratio(bad_counts @ bad_votes, bad_counts @ voted, _PRIOR_ON_BAD),
        1 - accuracy_on_good,
    )
    return LabelModel(
        float(
            smoothed_ratio(
                good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD
            )
        ),
        accuracy_on_good.tolist(),
        accuracy_on_bad.tolist(),
    )
