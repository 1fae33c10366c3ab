"""Utilities for concatenating per-word token ids and packing token id arrays as bytes."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tradeloom.llm.arrays import flatten_lists, unflatten_lists, strings_from_buffers
from tradeloom.llm.tasks import make_batch_udf


def concat_chunk_ids(
    chunks: pa.ListArray,
    encode: Callable[[pa.Array], pa.ListArray],
    before: Sequence[int] = (),
    after: Sequence[int] = (),
) -> pa.ListArray:
    """Concatenate the token ids of each text's chunks in order, prepending ``before`` and appending ``after``.

    Chunks are deduplicated before they are passed to ``encode``.
    """
    flat_chunks, chunk_offsets = flatten_lists(chunks)
    flat_chunks = flat_chunks.dictionary_encode()
    ids, id_offsets = flatten_lists(
        encode(flat_chunks.dictionary).take(flat_chunks.indices)
    )
    offsets = id_offsets[chunk_offsets]
    special_ids = np.array([*before, *after], np.int32)
    insert_positions = offsets[
        np.arange(len(chunks))[:, None] + np.repeat([0, 1], [len(before), len(after)])
    ]
    output_ids = np.insert(
        ids.to_numpy(), insert_positions.ravel(), np.tile(special_ids, len(chunks))
    )
    return unflatten_lists(
        output_ids, offsets + len(special_ids) * np.arange(len(offsets))
    )


def pack_ids(id_lists: pa.Array, dtype: str = "<u4") -> pa.BinaryArray:
    """Pack each list of ids into bytes as unsigned integers. Null lists become empty, and null ids are skipped."""
    values, offsets = flatten_lists(id_lists)
    values = values.cast(pa.from_numpy_dtype(np.dtype(dtype))).to_numpy()
    return strings_from_buffers(values.view(np.uint8), values.itemsize * offsets)


def pack_ids_column(
    spark: SparkSession, ids: Column | str, dtype: str = "<u4"
) -> Column:
    """Apply :func:`pack_ids` to a column, using little-endian unsigned 32-bit integers by default."""
    return make_batch_udf(spark, lambda id_lists: pack_ids(id_lists, dtype), "binary")(
        ids
    )
