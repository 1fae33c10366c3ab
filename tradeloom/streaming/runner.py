"""Start streaming queries and await their termination."""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeloom.scratch import new_scratch_path
from tradeloom.session import default_settings
from tradeloom.sources.files import PARQUET_SETTINGS, Location

_log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    **PARQUET_SETTINGS,
    # Spark's default state store keeps all state on the executor heap, which cannot hold years of trade ids.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job emits rows when a watermark advances, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Runner:
    """Launcher for a job's streaming queries, with a shared checkpoint root and trigger interval.

    Without an ``interval``, queries use the ``availableNow`` trigger: they process the existing input, then stop.
    """

    spark: SparkSession
    checkpoint: str
    interval: timedelta | None = None

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, interval: timedelta | None = None
    ) -> "Runner":
        """Create a runner with a new checkpoint in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "checkpoint"), interval)

    def has_started(self, name: str) -> bool:
        """Return whether the named query has been started with this checkpoint before."""
        return Location(self.spark, self.folder(name)).exists()

    def folder(self, name: str) -> str:
        """Return the checkpoint subdirectory for a query or for state persisted between batches."""
        return f"{self.checkpoint}/{name}"

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with its own checkpoint location."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        with default_settings(self.spark, _STREAM_SETTINGS):
            return (
                writer.queryName(self.folder(name))
                .option("checkpointLocation", self.folder(name))
                .start()
            )

    def append(
        self, name: str, df: DataFrame, path: str, table_format: str = "parquet"
    ) -> StreamingQuery:
        """Append a stream to a table. Each batch is committed atomically and exactly once."""
        return self.start(
            name, df.writeStream.format(table_format).option("path", path)
        )

    def show(self, df: DataFrame, optional: bool = False) -> StreamingQuery:
        """Print the first rows of each batch, with values untruncated. If ``optional``, a failure is only logged.

        Spark's built-in console sink would collect the whole batch in order to print those rows.
        """

        def print_first_rows(batch: DataFrame, batch_id: int) -> None:
            try:
                print(f"Batch {batch_id}")
                batch.show(truncate=False)
            except Exception:
                if not optional:
                    raise
                _log.exception("Batch %d could not be shown", batch_id)

        return self.for_each_batch("console", df, print_first_rows)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_paths: Iterable[str] = (),
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each batch and its id. A failed batch is replayed on restart.

        ``output_paths`` are the directories that ``process_batch`` writes by batch id. A new checkpoint resets ids
        to 0 and would overwrite existing batches, so it requires these directories to be empty.
        """
        if not self.has_started(name):
            for path in output_paths:
                if Location(self.spark, path).size() > 0:
                    raise FileExistsError(
                        f"{path} was not written with the checkpoint {self.checkpoint}."
                    )
        return self.start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )


def await_all(queries: Iterable[StreamingQuery], independent: bool = False) -> None:
    """Wait for all queries to terminate, then raise any failures.

    A failure is logged immediately and stops the other queries unless they are ``independent``.
    """
    running, failures = list(queries), []
    try:
        while running and (independent or not failures):
            time.sleep(_POLL_SECONDS)
            for query in [query for query in running if not query.isActive]:
                running.remove(query)
                try:
                    query.awaitTermination()
                except StreamingQueryException as exc:
                    _log.error("Query %s failed: %s", query.name, exc)
                    failures.append(exc)
    finally:
        for query in running:
            query.stop()
    if failures:
        raise (
            failures[0]
            if len(failures) == 1
            else ExceptionGroup("Several queries failed", failures)
        )
