"""Helpers for keeping intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.files import write_files


def new_scratch_path(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Name a new folder in ``parent``, by default under ``spark.checkpoint.dir``."""
    parent_dir = parent_dir or f"{_get_scratch_root(spark).rstrip('/')}/tradeloom"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, parent_dir: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``. It also enables column pruning on later reads
    and gives Spark accurate size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix, parent_dir)
    write_files(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeloom-"))
    return sc.getCheckpointDir()
