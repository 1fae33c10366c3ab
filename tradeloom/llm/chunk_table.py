"""Tokenize text using a lookup table of distinct chunks.

If tokens never cross word boundaries, a text's token ids are the concatenation of its words' ids. A corpus has far
fewer distinct words than total words, so each is tokenized once and its ids are joined back to its occurrences.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tradeloom.llm.arrays import interleave
from tradeloom.llm.documents import stage_table, sanitize_text
from tradeloom.llm.lexicon import Lexicon, select_most_frequent
from tradeloom.llm.tasks import make_batch_udf, map_batches, share
from tradeloom.llm.token_ids import concat_chunk_ids

TABLE_BYTES = 64 * 2**20

Encoder = Callable[[pa.Array], pa.ListArray]


class Segmenter(Protocol):
    """A tokenizer whose tokens never cross chunk boundaries."""

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks of UTF-8 bytes."""

    def segment(self, chunks: list[str]) -> list[list[int]]:
        """Return the token ids of each chunk."""


def chunk_encoder(
    documents: DataFrame,
    segmenter: Segmenter,
    prefix_ids: Sequence[int],
    suffix_ids: Sequence[int],
    table_bytes: int,
) -> Encoder:
    """Build an executor-side encoder that returns each text's token ids between ``prefix_ids`` and ``suffix_ids``.

    Spark counts chunks across the corpus and tokenizes the repeated ones into a lookup table. The table is broadcast,
    so neither texts nor ids are shuffled and frequent words do not become hot keys. It is therefore limited to the
    most frequent chunks that fit in ``table_bytes``, and each batch tokenizes its remaining distinct chunks on the
    fly. The table size does not affect the resulting ids.
    """
    spark = documents.sparkSession
    broadcast_segmenter = share(spark, segmenter)
    broadcast_table = share(
        spark, _build_table(documents, broadcast_segmenter, table_bytes)
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        tokenizer = broadcast_segmenter.value
        return concat_chunk_ids(
            tokenizer.chunks(texts),
            lambda chunks: broadcast_table.value.ids_of(chunks, tokenizer),
            prefix_ids,
            suffix_ids,
        )

    return encode


@dataclass(frozen=True)
class _ChunkTable:
    chunks: Lexicon
    ids: pa.ListArray

    def ids_of(self, chunks: pa.Array, segmenter: Segmenter) -> pa.ListArray:
        indices = self.chunks.find(chunks)
        is_missing = indices < 0
        return interleave(
            self.ids.take(indices[~is_missing]),
            _segment(chunks.filter(is_missing), segmenter),
            is_missing,
        )


def _build_table(
    documents: DataFrame, segmenter: Broadcast, table_bytes: int
) -> _ChunkTable:
    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = segmenter.value.chunks(batch["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), names=["chunk", "count"])

    counts = map_batches(
        documents.select(sanitize_text().alias("text")),
        count_chunks,
        "chunk binary, count long",
    )
    repeated = stage_table(
        counts.groupBy("chunk").agg(F.sum("count").alias("count")).filter("count > 1"),
        "chunks",
    )
    # Each input byte costs one byte of storage and up to one 4-byte token id. The constant covers offsets and the index.
    top_chunks = select_most_frequent(
        repeated, col("count"), 5 * length("chunk").cast("long") + 32, table_bytes
    )
    segment_udf = make_batch_udf(
        documents.sparkSession,
        lambda chunks: _segment(chunks, segmenter.value),
        "array<int>",
    )
    table = top_chunks.select("chunk", segment_udf("chunk").alias("ids")).toArrow()
    chunks = table["chunk"].combine_chunks()
    ids = table["ids"].combine_chunks()
    return _ChunkTable(Lexicon(chunks), ids.cast(pa.list_(pa.int32())))


def _segment(chunks: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    return pa.array(
        segmenter.segment(chunks.cast(pa.string()).to_pylist()), pa.list_(pa.int32())
    )
