"""Train and persist a model, then use it to score new data."""

import json
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeloom.models.autoencoder import Autoencoder
from tradeloom.models.features import Scaling
from tradeloom.models.isolation_forest import IsolationForest
from tradeloom.models.kmeans import KMeans
from tradeloom.models.plane import PrincipalPlane
from tradeloom.models.scoring import DEFAULT_CONTAMINATION, Model
from tradeloom.operators.order_statistics import find_top_fraction_cutoff
from tradeloom.operators.volumes import METRIC_KEY
from tradeloom.schemas import DATE, DOUBLE, BOOLEAN, STRING, schema
from tradeloom.sources.files import Mode, write_files

MODEL_KINDS = {
    "plane": PrincipalPlane,
    "kmeans": KMeans,
    "isolation_forest": IsolationForest,
    "autoencoder": Autoencoder,
}
MIN_TRAINING_ROWS = 3
FLAGGED_ROWS_SCHEMA = schema(
    security_id=STRING,
    region_id=STRING,
    date=DATE,
    score=DOUBLE,
    threshold=DOUBLE,
    flagged=BOOLEAN,
)


class InsufficientDataError(ValueError):
    """Raised when there are too few rows to train a model."""


@dataclass(frozen=True)
class Detector:
    """A fitted model and its anomaly score threshold, both fixed at training time."""

    kind: str
    model: Model
    threshold: float

    @classmethod
    def train(
        cls,
        features: DataFrame,
        kind: str = "plane",
        contamination: Fraction = DEFAULT_CONTAMINATION,
    ) -> "Detector":
        """Fit a model and set the threshold to the lowest training score in the top ``contamination`` fraction.

        ``features`` is scanned several times, so consider materializing it first.
        """
        row_count = features.count()
        if row_count < MIN_TRAINING_ROWS:
            raise InsufficientDataError(
                f"Training needs {MIN_TRAINING_ROWS} rows, but there are {row_count}."
            )
        model = MODEL_KINDS[kind].fit(features)
        cutoff_row = find_top_fraction_cutoff(
            model.score(features), METRIC_KEY, contamination, row_count
        ).first()
        return cls(kind, model, cutoff_row["score"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by :meth:`save`."""
        payload = json.loads(spark.read.text(path).first()["value"])
        parameters = payload["model"]
        if "scaling" in parameters:
            parameters["scaling"] = Scaling(**parameters["scaling"])
        return cls(
            payload["kind"],
            MODEL_KINDS[payload["kind"]](**parameters),
            payload["threshold"],
        )

    def save(self, spark: SparkSession, path: str, mode: Mode = "create") -> None:
        """Write the detector as JSON to a directory, which by default must not already exist."""
        json_df = spark.range(1, numPartitions=1).select(
            lit(json.dumps(asdict(self))).alias("value")
        )
        write_files(json_df, path, mode, file_format="text")

    def flag(self, features: DataFrame) -> DataFrame:
        """Return each row's key, its ``score``, the ``threshold`` and whether it is ``flagged``."""
        return self.model.score(features).select(
            *METRIC_KEY,
            "score",
            lit(self.threshold).alias("threshold"),
            (col("score") >= self.threshold).alias("flagged"),
        )
