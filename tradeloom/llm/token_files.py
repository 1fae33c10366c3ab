"""Write token ids to compact binary shards for training, and read them back.

An output directory contains ``shards`` (see ``token_shards``) and a Parquet ``manifest`` with the ``file``, ``start``,
``n_documents`` and ``n_tokens`` of each shard. Every task attempt uses unique file names, and only attempts that Spark
commits are added to the manifest. A lost executor can therefore leave an orphan file, but never a bad manifest entry.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id

from tradeloom.llm.arrays import strings_to_buffers
from tradeloom.llm.documents import add_struct_columns, stage_table
from tradeloom.llm.tasks import make_batch_udf, map_batches, share
from tradeloom.llm.token_ids import pack_ids_column, pack_ids
from tradeloom.llm.token_shards import compress, read_shard, serialize_shard
from tradeloom.sources.files import Location, write_files


def write_token_files(
    encoded_df: DataFrame, path: str, vocab_size: int, shard_bytes: int = 64 * 2**20
) -> None:
    """Write the ``doc_id`` and ``ids`` of all rows to a new directory, sorted by ascending ``doc_id``.

    Rows with a null ``doc_id`` sort last, ties are broken by a hash of the token ids, and duplicate rows are kept.
    Null arrays are written as empty arrays and null ids are skipped. Empty input produces an empty manifest. Ids
    must be less than ``vocab_size``. A shard is closed after the batch that brings it to ``shard_bytes``, and
    documents never span shards. The directory must be on a file system accessible to both Spark and PyArrow.
    """
    spark = encoded_df.sparkSession
    if Location(spark, path).holds("manifest"):
        raise FileExistsError(f"{path} already holds token files.")
    # A unique row id lets the sort spread identical rows across partitions, which avoids skew.
    columns = col("doc_id").cast("long"), pack_ids_column(
        spark, "ids", _get_id_dtype(vocab_size)
    ).alias("ids")
    staged_df = stage_table(
        encoded_df.select(*columns).withColumn("row", monotonically_increasing_id()),
        "token-ids",
    )
    rank_to_id = _rank_ids_by_frequency(staged_df, vocab_size)

    sort_keys = asc_nulls_last("doc_id"), "tie", "row"
    compressed_df = _compress(
        staged_df.withColumn("tie", F.hash("ids")), rank_to_id, vocab_size
    )
    sorted_df = compressed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards_df = stage_table(
        _write_shards(
            sorted_df, _get_shard_dir_uri(spark, path), rank_to_id, shard_bytes
        ),
        "token-shards",
    )

    window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = F.sum("n_tokens").over(window) - col("n_tokens")
    write_files(
        shards_df.select("file", start.alias("start"), "n_documents", "n_tokens"),
        f"{path}/manifest",
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the ``doc_id``, ``ids`` and global token offset (``start``) of every document under ``path``.

    If ``packed`` is true, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
    """
    shard_dir_uri = _get_shard_dir_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(shard_dir_uri)
        for batch in batches:
            for shard in batch.to_pylist():
                with file_system.open_input_stream(f"{root}/{shard['file']}") as file:
                    content = file.read()
                for documents in read_shard(content, shard["start"]):
                    yield (
                        documents.set_column(2, "ids", pack_ids(documents["ids"]))
                        if packed
                        else documents
                    )

    manifest_df = spark.read.parquet(f"{path}/manifest")
    partitioned_df = manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "start"
    )
    return map_batches(
        partitioned_df,
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _get_id_dtype(vocab_size: int) -> str:
    """Return the dtype used to stage token ids before they are ranked."""
    return "<u2" if vocab_size <= 2**16 else "<u4"


def _rank_ids_by_frequency(df: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the distinct token ids sorted by descending frequency, then by ascending id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = strings_to_buffers(batch["ids"])[0].view(_get_id_dtype(vocab_size))
            if ids.max(initial=0) >= vocab_size:
                raise ValueError(
                    f"The id {ids.max()} is not in a vocabulary of {vocab_size}."
                )
            counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = map_batches(df.select("ids"), count_ids, "id long, count long")
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return totals.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _compress(df: DataFrame, rank_to_id: np.ndarray, vocab_size: int) -> DataFrame:
    id_to_rank = np.zeros(vocab_size, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    shared_id_to_rank = share(df.sparkSession, id_to_rank)

    def compress_batch(ids: pa.Array) -> pa.StructArray:
        data, offsets = strings_to_buffers(ids)
        values = data.view(_get_id_dtype(vocab_size))
        return compress(values, offsets // values.itemsize, shared_id_to_rank.value)

    compress_udf = make_batch_udf(
        df.sparkSession, compress_batch, "n_tokens long, control binary, data binary"
    )
    return add_struct_columns(df, compress_udf("ids")).drop("ids")


def _write_shards(
    sorted_df: DataFrame, shard_dir_uri: str, rank_to_id: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Write shards and return one row per shard with its file name, counts and the sort key of its first document."""
    shared_rank_to_id = share(sorted_df.sparkSession, rank_to_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(shard_dir_uri)
        file_system.create_dir(root)
        for shard_batches in _group_batches(batches, shard_bytes):
            file_name = f"{shard_batches[0]['doc_id'][0]}-{uuid.uuid4().hex}.tokens"
            with file_system.open_output_stream(f"{root}/{file_name}") as file:
                file.writelines(serialize_shard(shard_batches, shared_rank_to_id.value))
            counts = np.concatenate([batch["n_tokens"] for batch in shard_batches])
            sort_key = {
                key: shard_batches[0][key][:1] for key in ("doc_id", "tie", "row")
            }
            yield pa.record_batch(
                sort_key
                | {
                    "file": [file_name],
                    "n_documents": [len(counts)],
                    "n_tokens": [counts.sum()],
                }
            )

    return map_batches(
        sorted_df,
        write_partition,
        "doc_id long, tie int, row long, file string, n_documents long, n_tokens long",
    )


def _group_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= target_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _get_shard_dir_uri(spark: SparkSession, path: str) -> str:
    """Return the shard directory as a PyArrow URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    scheme, _, rest = Location(spark, f"{path}/shards").absolute().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
