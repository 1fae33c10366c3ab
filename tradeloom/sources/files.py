"""Path-based file readers and writers for any file system that Spark supports."""

import secrets
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.session import get_core_count, default_settings

Mode = Literal["create", "append", "replace", "replace_partitions"]

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 512 * 2**30

PARQUET_SETTINGS = {
    # Unlike Spark's default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most of the data is hex ids and digests, which zstd halves in size and Snappy does not compress.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Creating a file costs far more than writing a few rows to it, so even a small result is worth parallelizing
# across all cores when it is written to many partition directories.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

_SAVE_MODES = {
    "create": "error",
    "append": "append",
    "replace": "overwrite",
    "replace_partitions": "overwrite",
}


class Location:
    """Wraps a Hadoop FileSystem path for operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path. The catalog would resolve a relative one against its own directory."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether this path is a directory containing a file or subdirectory called ``name``."""
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def file_count(self) -> int:
        """Return the number of files under this path."""
        return (
            self._file_system.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def allows_unicode(self) -> bool:
        """Return whether non-ASCII file names are supported. On local disk this depends on the JVM's startup locale."""
        is_local = self._file_system.getUri().getScheme() == "file"
        return (
            not is_local
            or self._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def make_folder(self) -> None:
        """Create a directory at this path, including any missing parents."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, whose parent directory must exist."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}.")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``paths``, limiting partition discovery to one task per core instead of one per subdirectory."""
    if not paths:
        return create_empty_df(spark, schema)
    with default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_core_count(spark)
            )
        },
    ):
        return spark.read.load(list(paths), file_format, schema, **options)


def read_output(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if nothing has been written yet."""
    return read_files(
        spark,
        [path] if Location(spark, path).exists() else [],
        schema,
        file_format,
        **options,
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None
) -> DataFrame:
    """Stream a Parquet directory or single file, limiting the micro-batch size to ``batch_bytes`` if set."""
    if Location(spark, path).is_file():
        # The file stream source accepts only directories and globs, so use a glob that matches just this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(**read_options)
        .parquet(path)
        .select(*schema.names)
    )


def write_files(
    df: DataFrame,
    path: str,
    mode: Mode = "create",
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``df`` to ``path`` without a shuffle."""
    writer = (
        df.write.format(file_format).mode(_SAVE_MODES[mode]).partitionBy(*partition_by)
    )
    writer.option(
        "partitionOverwriteMode",
        "dynamic" if mode == "replace_partitions" else "static",
    )
    # Hadoop stages all writes under one attempt id. Randomize it to avoid committing stale files from a killed write.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    with default_settings(df.sparkSession, PARQUET_SETTINGS):
        writer.options(**options).save(path)


def write_balanced(
    df: DataFrame,
    path: str,
    mode: Mode,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    sort_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Rebalance and write ``df`` so that small partitions get one file each and large ones are split across tasks."""
    df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    with default_settings(
        df.sparkSession, PARTITIONED_WRITE_SETTINGS if partition_by else {}
    ):
        write_files(df, path, mode, partition_by, file_format, **options)
