"""Run NumPy and Arrow code on size-limited batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def make_batch_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to each batch of values."""
    _limit_batch_size(spark)
    return arrow_udf(lambda values: kernel(values), return_type)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the Arrow record batches of each partition."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size and its code using cloudpickle. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has already configured it.

    Kernels use many times their input size in memory, so Spark's default batches are too large. The setting is read
    at query execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
