"""Helpers for testing streaming jobs with incremental input, restarts and simulated crashes."""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from tests.support.rows import add_parquet_file
from tradeloom.sources.data_folder import INPUT_TABLES, DataFolder
from tradeloom.sources.topics import Topic
from tradeloom.streaming.runner import Runner, await_all


class Inbox:
    """A data directory that tests append to in order to simulate streaming input."""

    def __init__(self, spark, data_dir: Path) -> None:
        self.data = DataFolder(spark, str(data_dir))
        self._folder = data_dir

    def deliver(self, table_name: str, rows: Iterable[dict]) -> DataFolder:
        """Append rows to a table as a new Parquet file."""
        add_parquet_file(
            self._folder / f"{table_name}.parquet", rows, INPUT_TABLES[table_name]
        )
        return self.data

    def in_thirds(
        self, source_dir: str, table_name: str, order_by: str | None = None
    ) -> Iterator[DataFolder]:
        """Append a source table in three batches, optionally sorted by the space-separated ``order_by`` columns."""
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = (
            source_table.sort_by([(name, "ascending") for name in order_by.split()])
            if order_by
            else source_table
        ).to_pylist()
        for batch in range(3):
            yield self.deliver(
                table_name, rows[len(rows) * batch // 3 : len(rows) * (batch + 1) // 3]
            )


class FlakyTopic:
    """A topic wrapper whose first ``failures`` subscriptions fail on reaching offset 2 or later."""

    def __init__(self, topic: Topic, failures: int) -> None:
        self._topic, self._failures = topic, failures

    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""
        messages_df = self._topic.subscribe()
        self._failures -= 1
        if self._failures < 0:
            return messages_df
        injected_error = when(col("msg_offset") >= 2, raise_error("made-up outage"))
        return messages_df.withColumn(
            "msg_value", injected_error.otherwise(col("msg_value"))
        )


def drain(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for one or more streaming queries to terminate."""
    await_all(queries if isinstance(queries, list) else [queries])


def delete_last_commit(runner: Runner) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the batch wrote its output."""
    for commits_dir in Path(runner.checkpoint).glob("*/commits"):
        last_batch_id = max(
            int(commit.name)
            for commit in commits_dir.iterdir()
            if commit.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_with_crash_recovery(
    batches: Iterable[DataFolder], runner: Runner, start_job: Callable
) -> None:
    """Run a job to completion after each input batch, replaying the second batch after a simulated crash."""
    for batch_index, data in enumerate(batches):
        drain(start_job(data))
        if batch_index == 1:
            delete_last_commit(runner)
            drain(start_job(data))
