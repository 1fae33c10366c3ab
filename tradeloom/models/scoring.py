"""Common model interface and score-based anomaly flagging."""

from collections.abc import Callable
from fractions import Fraction
from typing import Protocol

from pyspark.sql import DataFrame

from tradeloom.operators.order_statistics import flag_top_fraction
from tradeloom.operators.volumes import METRIC_KEY
from tradeloom.scratch import materialize

DEFAULT_CONTAMINATION = Fraction(1, 100)


class Model(Protocol):
    """A fitted model. Its size is determined by its hyperparameters and does not grow with the data."""

    def score(self, features: DataFrame) -> DataFrame:
        """Add a ``score`` column, where higher values are more anomalous."""


def detect_anomalies(
    features: DataFrame,
    fit: Callable[[DataFrame], Model],
    contamination: Fraction = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """Fit a model to all rows, score them, and flag the top ``contamination`` fraction, breaking ties by key."""
    features = materialize(features, "features")
    scored = materialize(fit(features).score(features), "scores")
    return flag_top_fraction(scored, METRIC_KEY, contamination, scored.count())
