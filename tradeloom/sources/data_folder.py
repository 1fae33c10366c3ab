"""Access to a directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_micros

from tradeloom import schemas
from tradeloom.operators.bitemporal import current
from tradeloom.scratch import new_scratch_path
from tradeloom.sources.files import (
    MAX_BATCH_BYTES,
    Location,
    stream_parquet,
    write_files,
)
from tradeloom.sources.topics import TRADE_TOPIC, FolderTopic

INPUT_TABLES = {
    "trades": schemas.TRADES,
    "trade_changes": schemas.TRADE_CHANGES,
    "topic_messages": schemas.MESSAGES,
    "trade_file_lines": schemas.TRADE_FILE_LINES,
    "securities": schemas.SECURITIES,
    "regions": schemas.REGIONS,
    "security_listings": schemas.SECURITY_ATTRIBUTES,
    "region_listings": schemas.REGION_ATTRIBUTES,
    "broker_offsets": schemas.BROKER_OFFSETS,
    "consumer_offsets": schemas.CONSUMER_OFFSETS,
    "job_attempts": schemas.JOB_ATTEMPTS,
}


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables in ``INPUT_TABLES`` with their declared schemas."""

    spark: SparkSession
    path: str
    batch_bytes: int | None = MAX_BATCH_BYTES

    def table(self, name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        schema = INPUT_TABLES[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self._path_of(name))
            .select(*schema.names)
        )

    def current_trades(self) -> DataFrame:
        """Return the trade versions that have been neither corrected nor deleted."""
        return current(self.table("trades"))

    def stream(self, name: str) -> DataFrame:
        """Stream a table directly from its files, with no ordering guarantee."""
        return stream_parquet(
            self.spark, self._path_of(name), INPUT_TABLES[name], self.batch_bytes
        )

    def topic(self, name: str = TRADE_TOPIC) -> FolderTopic:
        """Return the named topic, backed by the ``topic_messages`` table."""
        return FolderTopic(
            self.spark,
            self._path_of("topic_messages"),
            name,
            batch_bytes=self.batch_bytes,
        )

    def replay(
        self, table_names: Sequence[str], time_col: str, min_steps: int = 2
    ) -> Iterator["DataFolder"]:
        """Replay stored tables in ``time_col`` order to backfill a stream.

        The tables are copied once and partitioned into time ranges with similar row counts, each up to roughly
        ``batch_bytes`` in size. Each step moves the next partition into a scratch directory and yields that
        directory, so the caller can process the new data as a single micro-batch.
        """
        total_bytes = sum(
            Location(self.spark, self._path_of(name)).size() for name in table_names
        )
        num_steps = max(
            min_steps, math.ceil(total_bytes / (self.batch_bytes or math.inf))
        )
        quantiles = percentile_approx(
            unix_micros(time_col), [step / num_steps for step in range(num_steps)]
        )
        bounds = (self.table(table_names[0]).select(quantiles).first()[0] or [])[1:]
        range_index = size(
            F.filter(
                lit(bounds).cast("array<long>"),
                lambda bound: bound <= unix_micros(time_col),
            )
        )

        root = new_scratch_path(self.spark, "replay")
        staging, landing = (
            DataFolder(self.spark, f"{root}/{subdir}", None)
            for subdir in ("waiting", "arrived")
        )
        for name in table_names:
            df = self.table(name)
            write_files(
                df.withColumn("stretch", range_index),
                staging._path_of(name),
                "create",
                ["stretch"],
            )
            Location(self.spark, landing._path_of(name)).make_folder()
        for step in range(num_steps):
            for name in table_names:
                source, target = (
                    Location(self.spark, f"{folder._path_of(name)}/stretch={step}")
                    for folder in (staging, landing)
                )
                if source.exists():
                    source.move_to(target)
            yield landing

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
