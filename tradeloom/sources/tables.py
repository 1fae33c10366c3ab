"""Table storage: Parquet directories partitioned by day or month, and connector-backed tables.

A table supports one writer at a time. Spark stages every write and commits it at the end, so a lost executor leaves
no partial output. The commit swaps partitions one by one, however, so a rewrite that reads from the table itself
first saves its result to a journal. If the application is interrupted, the rewrite is recovered from that journal.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    spark_partition_id,
    unix_micros,
)
from pyspark.sql.types import StructType

from tradeloom.functions.dates import EPOCH, day_literal, is_in_dates
from tradeloom.operators.joins import lookup_join, semi_join, anti_join
from tradeloom.schemas import DATE, schema
from tradeloom.scratch import materialize
from tradeloom.sources.files import (
    Location,
    Mode,
    create_empty_df,
    read_files,
    read_output,
    write_balanced,
    write_files,
)

# A partition is worth compacting once it has at least this many files and their average size is below this limit.
MANY_FILES = 64
_SMALL_FILE_BYTES = 4 * 2**20

# Rows per file: the minimum worth writing, and the size at which a partition's file count no longer matters.
_TINY_FILE_ROWS = 2_000
_LARGE_FILE_ROWS = 100_000


def collect_distinct_dates(df: DataFrame, day: Column | str) -> list[date]:
    """Collect the sorted, distinct non-null dates. The result is bounded by the date range, not the row count."""
    return sorted(value for (value,) in df.select(day).distinct().collect() if value)


def get_max_timestamp(df: DataFrame, timestamp_col: Column | str) -> datetime | None:
    """Return the maximum of a timestamp expression, in UTC rather than the system time zone."""
    (micros,) = df.select(unix_micros(F.max(timestamp_col))).first()
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``partition_by`` is a date column, derived by ``partition_value`` if it is not in the schema. Files are
    sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """

    name: str
    schema: StructType = field(hash=False)
    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    sort_by: tuple[str, ...] = ()

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return (
            self.partition_value() if self.partition_value else col(self.partition_by)
        )

    def folder_of(self, partition: date) -> str:
        """Return a partition's directory name."""
        return f"{self.partition_by}={partition}"

    def stored_schema(self) -> StructType:
        """Return the declared schema, plus the partition column if it is derived."""
        return schema(
            *self.schema, **({self.partition_by: DATE} if self.partition_value else {})
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the declared schema. Numbers are rounded, or become null on overflow."""
        return df.select(
            *(col(column.name).try_cast(column.dataType) for column in self.schema)
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``<root>/<name>``. If ``database`` is set, the catalog is updated after every write."""

    spark: SparkSession
    root: str
    spec: TableSpec
    database: str | None = None

    @property
    def path(self) -> str:
        """The table's storage path."""
        return f"{self.root}/{self.spec.name}"

    @property
    def catalog_name(self) -> str:
        """The table's qualified name in the catalog."""
        return f"{self.database}.{self.spec.name}"

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return Location(self.spark, self.path).exists()

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column even if it is derived."""
        return read_output(self.spark, self.path, self.spec.stored_schema())

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the declared columns. If ``partitions`` is given, only their files are listed and read."""
        if partitions is None:
            return self.scan().select(*self.spec.schema.names)
        df = read_files(
            self.spark,
            self._existing_paths(partitions),
            self.spec.stored_schema(),
            basePath=self.path,
        )
        return df.select(*self.spec.schema.names)

    def partitions_with(self, keys: DataFrame) -> list[date]:
        """Return the partitions containing a row that matches ``keys``, reading only the key columns."""
        return collect_distinct_dates(
            semi_join(self.scan(), keys), self.spec.partition_by
        )

    def create(self) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        for name in self._catalog_entries():
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name}
            )
        self.replace(create_empty_df(self.spark, self.spec.schema))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.recover()
        self._write(df, "append")

    def append_row(self, **values: object) -> None:
        """Append a single row, such as a log entry."""
        single_row_df = self.spark.range(1, numPartitions=1)
        self.append(
            single_row_df.withColumns(
                {name: lit(value) for name, value in values.items()}
            )
        )

    def replace(self, df: DataFrame, from_files: bool = False) -> None:
        """Overwrite the table. ``df`` must not read from this table.

        Set ``from_files`` if ``df`` is a direct file scan, which is cheap to count first. It is then shuffled only
        if writing it with its current partitioning would produce small files.
        """
        self.recover()
        self._write(df, "replace", from_files)

    def overwrite_partitions(
        self, df: DataFrame, emptied: Collection[date] = (), from_files: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, truncate those in ``emptied``, and leave the rest unchanged."""
        self.recover()
        self._overwrite_partitions(df, emptied, from_files)

    def merge(
        self, df: DataFrame, keys: DataFrame, partitions: Collection[date] | None = None
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``df``, rewriting only the affected partitions.

        Both inputs are read twice, so consider materializing them. If the result of :meth:`partitions_with` is
        already available for the keys, pass it as ``partitions`` to avoid a full table scan.
        """
        self.recover()
        is_matched = isnotnull("matched")
        target_df = (
            self.scan()
            if partitions is None
            else self.scan().filter(
                is_in_dates(col(self.spec.partition_by), partitions)
            )
        )
        target_df = lookup_join(
            target_df, keys.distinct().withColumn("matched", lit(True)), keys.columns
        )
        partition_status_df = (
            target_df.select(
                self.spec.partition_by,
                is_matched.alias("touched"),
                (~is_matched).alias("remains"),
            )
            .union(df.select(self.spec.partition(), lit(True), lit(True)))
            .groupBy(self.spec.partition_by)
            .agg(bool_or("touched"), bool_or("remains"))
        )
        affected_partitions = {
            partition: has_rows
            for partition, is_affected, has_rows in partition_status_df.collect()
            if is_affected
        }
        if affected_partitions:
            unmatched_df = anti_join(self.read(affected_partitions), keys)
            emptied = [
                partition
                for partition, has_rows in affected_partitions.items()
                if not has_rows
            ]
            self._rewrite(
                unmatched_df.unionByName(self.spec.conform(df)), emptied, gather=False
            )

    def merge_small_files(
        self, partitions: Collection[date], many_files: int = MANY_FILES
    ) -> None:
        """Compact any of the given partitions that have many small files. Larger partitions qualify less often."""

        def is_fragmented(partition: date) -> bool:
            partition_dir = Location(
                self.spark, f"{self.path}/{self.spec.folder_of(partition)}"
            )
            file_count = partition_dir.file_count()
            return (
                file_count >= many_files
                and partition_dir.size() < file_count * _SMALL_FILE_BYTES
            )

        self.recover()
        if fragmented := list(filter(is_fragmented, partitions)):
            self._rewrite(self.read(fragmented), (), gather=True)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Jobs call this before reading a table they intend to modify."""
        self._finish_rewrite(gather=True)

    def _finish_rewrite(self, gather: bool) -> None:
        marker = Location(self.spark, f"{self._journal}/_unfinished")
        if marker.exists():
            journal_df = read_output(
                self.spark, self._journal, schema(*self.spec.schema, emptied=DATE)
            )
            df = journal_df.filter(isnull("emptied"))
            emptied = collect_distinct_dates(journal_df, "emptied")
            self._overwrite_partitions(df, emptied, from_files=not gather)
            marker.move_to(Location(self.spark, f"{self._journal}/_finished"))

    @property
    def _journal(self) -> str:
        return f"{self.root}/journals/{self.spec.name}"

    def _existing_paths(self, partitions: Collection[date]) -> list[str]:
        folders = filter(
            Location(self.spark, self.path).holds,
            map(self.spec.folder_of, set(partitions)),
        )
        return [f"{self.path}/{folder}" for folder in folders]

    def _rewrite(self, df: DataFrame, emptied: Collection[date], gather: bool) -> None:
        """Overwrite partitions via the journal. If ``gather`` is set, shuffle to minimize the number of files."""
        emptied_dates = array(*map(day_literal, emptied)).cast("array<date>")
        tombstones_df = self.spark.range(1, numPartitions=1).select(
            explode(emptied_dates).alias("emptied")
        )
        write_files(
            df.unionByName(tombstones_df, allowMissingColumns=True),
            self._journal,
            "replace",
        )
        Location(self.spark, f"{self._journal}/_unfinished").make_folder()
        self._finish_rewrite(gather)

    def _overwrite_partitions(
        self, df: DataFrame, emptied: Collection[date], from_files: bool = False
    ) -> None:
        self._write(df, "replace_partitions", from_files)
        for path in self._existing_paths(emptied):
            write_files(
                create_empty_df(self.spark, self.spec.schema).drop(
                    self.spec.partition_by
                ),
                path,
                "replace",
            )
        if emptied:
            self._update_catalog()

    def _write(self, df: DataFrame, mode: Mode, from_files: bool = False) -> None:
        df = self.spec.conform(df)
        partition_by = [self.spec.partition_by] if self.spec.partition_by else []
        if partition_by:
            df = df.withColumn(self.spec.partition_by, self.spec.partition())
        if from_files and partition_by and self._fills_files(df):
            write_files(
                df.sortWithinPartitions(*partition_by, *self.spec.sort_by),
                self.path,
                mode,
                partition_by,
            )
        else:
            write_balanced(df, self.path, mode, partition_by, sort_by=self.spec.sort_by)
        self._update_catalog()

    def _fills_files(self, df: DataFrame) -> bool:
        """Return whether files would be large enough if each task wrote one per table partition it has rows for."""
        task_partitions_df = df.select(
            self.spec.partition_by, spark_partition_id().alias("task")
        )
        task_partitions_df = task_partitions_df.groupBy(
            *task_partitions_df.columns
        ).count()
        file_count, row_count, partition_count = task_partitions_df.agg(
            count("*"), F.sum("count"), size(collect_set(self.spec.partition_by))
        ).first()
        min_avg_rows = (
            _TINY_FILE_ROWS
            if 2 * file_count <= MANY_FILES * partition_count
            else _LARGE_FILE_ROWS
        )
        return file_count > 0 and row_count >= file_count * min_avg_rows

    def _catalog_entries(self) -> dict[str, StructType]:
        """Return the table's catalog names, mapped to their schemas.

        A derived partition column is not part of the declared schema. It is exposed through a second entry, such as
        ``transactions_by_trade_date``, for queries that need partition pruning.
        """
        entries = {self.catalog_name: self.spec.schema}
        if self.spec.partition_value:
            entries[f"{self.catalog_name}_by_{self.spec.partition_by}"] = (
                self.spec.stored_schema()
            )
        return entries if self.database else {}

    def _update_catalog(self) -> None:
        for name, table_schema in self._catalog_entries().items():
            sql_args = {
                "name": name,
                "path": Location(self.spark, self.path).absolute(),
            }
            partition_col = self.spec.partition_by
            layout = (
                f"PARTITIONED BY ({partition_col})"
                if partition_col in table_schema.names
                else "OPTIONS (recursiveFileLookup true)"
            )
            definition = (
                f"({table_schema.toDDL()}) USING parquet {layout} LOCATION :path"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition}",
                args=sql_args,
            )
            if partition_col in table_schema.names:
                self.spark.sql(
                    "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args=sql_args
                )
            self.spark.catalog.refreshTable(name)


@dataclass(frozen=True)
class ConnectorTable:
    """An existing table accessed through a Spark connector, such as ``jdbc`` with ``url`` and ``dbtable`` options."""

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(self) -> DataFrame:
        """Read all rows. Filters are pushed down where the connector supports it.

        JDBC reads in a single task unless the options set ``partitionColumn``, its bounds and ``numPartitions``.
        """
        return self.spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        df.write.format(self.format).options(**self.options).mode("append").save()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, preserving its schema. The new rows are materialized before any are deleted."""
        columns = (
            col(column.name).cast(column.dataType) for column in self.read().schema
        )
        writer = materialize(df.select(*columns), "replacement").write.format(
            self.format
        )
        writer.options(**{"truncate": "true", **self.options}).mode("overwrite").save()
