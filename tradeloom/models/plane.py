"""A two-component linear autoencoder, solved with PCA.

The optimal encoder spans the first two principal components (Baldi and Hornik, 1989), so no iterative training
is needed: one aggregation computes the covariance matrix, and the reconstruction error is the distance to a plane.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, zeroifnull

from tradeloom.models.features import Scaling


@dataclass(frozen=True)
class PrincipalPlane:
    """Best-fit plane through the origin for the standardized features, defined by its unit normal."""

    scaling: Scaling
    normal: list[float]

    @classmethod
    def fit(cls, features: DataFrame) -> "PrincipalPlane":
        """Fit the plane, using the minimum-variance direction of the standardized features as its normal."""
        scaling = Scaling.fit(features)
        scaled_columns = scaling.columns()
        covariance_exprs = [
            array(*(zeroifnull(avg(x * y)) for y in scaled_columns))
            for x in scaled_columns
        ]
        _, eigenvectors = np.linalg.eigh(
            np.array(features.select(*covariance_exprs).first())
        )
        return cls(scaling, eigenvectors[:, 0].tolist())

    def score(self, features: DataFrame) -> DataFrame:
        """Add each row's distance from the plane as its ``score``."""
        signed_distance = sum(
            value * weight
            for value, weight in zip(self.scaling.columns(), self.normal, strict=True)
        )
        return features.withColumn("score", F.abs(signed_distance))
