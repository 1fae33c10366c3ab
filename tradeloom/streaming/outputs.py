"""Idempotent sinks for ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeloom.schemas import LONG, schema
from tradeloom.sources.files import Location, read_output, write_files
from tradeloom.sources.tables import Table
from tradeloom.streaming.runner import Runner

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by any ``partition_by`` columns, then by ``batch_id``.

    Batch ids reset with a new checkpoint, so a log must only be used with one checkpoint.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting the output of any previous attempt."""
        with_batch_id = df.select(*self.schema.names, lit(batch_id).alias("batch_id"))
        write_files(
            with_batch_id,
            self.path,
            "replace_partitions",
            (*self.partition_by, "batch_id"),
        )

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        read_schema = schema(*self.schema, batch_id=LONG)
        return read_output(self.spark, self.path, read_schema).select(
            *read_schema.names
        )


@dataclass(frozen=True)
class Snapshots:
    """State snapshots for the last two batches, so a batch can read the previous snapshot while writing its own."""

    spark: SparkSession
    path: str
    schema: StructType

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's snapshot, overwriting the one from two batches ago, and return a DataFrame that reads it."""
        with_batch_id = df.select(*self.schema.names, lit(batch_id).alias("batch_id"))
        write_files(
            with_batch_id,
            self._slot(batch_id),
            "replace",
            ["batch_id"],
            **_SUCCESS_MARKER_OPTIONS,
        )
        return self.load(batch_id)

    def has(self, batch_id: int) -> bool:
        """Return whether a complete snapshot exists for a batch."""
        required_paths = (self._folder(batch_id), f"{self._slot(batch_id)}/_SUCCESS")
        return all(Location(self.spark, path).exists() for path in required_paths)

    def load(self, batch_id: int) -> DataFrame:
        """Read a batch's snapshot, or return an empty DataFrame if there is none."""
        return read_output(self.spark, self._folder(batch_id), self.schema)

    def last_batch_with_rows(self) -> int | None:
        """Return the batch id of the latest non-empty snapshot, or ``None`` if there is none."""
        snapshots = read_output(
            self.spark, self.path, schema(*self.schema, batch_id=LONG)
        )
        return snapshots.select(F.max("batch_id")).first()[0]

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot={batch_id % 2}"

    def _folder(self, batch_id: int) -> str:
        return f"{self._slot(batch_id)}/batch_id={batch_id}"


def start_incremental_merge(
    stream: DataFrame,
    table: Table,
    merge_batch: Callable[[DataFrame, int], DataFrame],
    runner: Runner,
) -> StreamingQuery:
    """Merge each batch into a table exactly once. The table is the only state, so late rows are never dropped.

    ``merge_batch`` returns the full new contents of the partitions that a batch affects. The result is staged
    before the table is modified, and a replay rewrites the staged data instead of merging a second time.
    """
    staging = Snapshots(runner.spark, runner.folder("prepared"), table.spec.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not staging.has(batch_id):
            staging.save(merge_batch(batch, batch_id), batch_id)
        table.overwrite_partitions(staging.load(batch_id))

    return runner.for_each_batch(table.spec.name, stream, process_batch)
