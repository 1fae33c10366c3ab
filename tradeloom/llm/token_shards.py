"""Binary file format for token shards, which a training data loader can read using only NumPy.

All numbers are little-endian. A shard contains the following sections, in order:

1. ``MAGIC``, then the number of ranks and the number of documents as 64-bit integers;
2. the token id of each rank, most frequent first, as 32-bit integers;
3. an ``INDEX_DTYPE`` entry for each document;
4. the control bytes of all documents, then their data bytes (see ``varint``).

Tokens are stored as frequency ranks, so the 256 most frequent tokens take one data byte. Each document is padded with
rank 0 to a control byte boundary so that it can be decoded independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tradeloom.llm import varint
from tradeloom.llm.arrays import (
    strings_to_buffers,
    unflatten_lists,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    strings_from_buffers,
)

MAGIC = b"TOKENS01"
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)

_TOKENS_PER_BATCH = 2**19


def compress(
    ids: np.ndarray, offsets: np.ndarray, id_to_rank: np.ndarray
) -> pa.StructArray:
    """Varint-encode each document's token ranks and return its ``n_tokens``, ``control`` bytes and ``data`` bytes."""
    counts = np.diff(offsets)
    control, data = varint.encode(
        np.insert(
            id_to_rank.take(ids), np.repeat(offsets[1:], -counts % varint.GROUP), 0
        )
    )
    control_offsets = _control_offsets(counts)
    data_offsets = lengths_to_offsets(varint.GROUP_DATA_LENGTHS.take(control))[
        control_offsets
    ]
    columns = (
        counts,
        strings_from_buffers(control, control_offsets),
        strings_from_buffers(data, data_offsets),
    )
    return pa.StructArray.from_arrays(columns, ["n_tokens", "control", "data"])


def serialize_shard(
    batches: list[pa.RecordBatch], rank_to_id: np.ndarray
) -> Iterator[bytes]:
    """Serialize batches of compressed documents into a shard, yielding its bytes in chunks."""
    yield MAGIC + np.array([len(rank_to_id), sum(map(len, batches))], "<i8").tobytes()
    yield rank_to_id.astype("<u4").tobytes()
    for batch in batches:
        doc_id = batch["doc_id"]
        data_bytes = np.diff(strings_to_buffers(batch["data"])[1])
        columns = doc_id.fill_null(0), doc_id.is_valid(), batch["n_tokens"], data_bytes
        yield np.rec.fromarrays(
            [np.asarray(column) for column in columns], INDEX_DTYPE
        ).tobytes()
    for section in ("control", "data"):
        for batch in batches:
            yield strings_to_buffers(batch[section])[0].tobytes()


def read_shard(content: bytes, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Decode a shard that begins at global token offset ``start`` into batches of ``doc_id``, ``start`` and ``ids``."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("This is not a token shard.")
    rank_count, document_count = np.frombuffer(content, "<i8", 2, len(MAGIC))
    header_size = len(MAGIC) + 16
    rank_to_id = np.frombuffer(content, "<u4", rank_count, header_size).astype(np.int32)
    index = np.frombuffer(
        content, INDEX_DTYPE, document_count, header_size + rank_to_id.nbytes
    )
    counts = index["n_tokens"].astype(np.int64)
    token_offsets = lengths_to_offsets(counts)
    control_offsets = _control_offsets(counts)
    data_offsets = lengths_to_offsets(index["data_bytes"])
    streams = np.frombuffer(
        content, np.uint8, offset=header_size + rank_to_id.nbytes + index.nbytes
    )
    control, data = np.split(streams, [control_offsets[-1]])
    if len(control) != control_offsets[-1] or len(data) != data_offsets[-1]:
        raise ValueError(
            "The token shard does not have the length that its index states."
        )

    for doc_slice in batch_slices(token_offsets, _TOKENS_PER_BATCH):
        first, end = doc_slice.start, doc_slice.stop
        ranks = varint.decode(
            control[control_offsets[first] : control_offsets[end]],
            data[data_offsets[first] : data_offsets[end]],
        )
        padded_starts = varint.GROUP * (
            control_offsets[doc_slice] - control_offsets[first]
        )
        ranks = np.delete(
            ranks,
            concat_ranges(
                padded_starts + counts[doc_slice], -counts[doc_slice] % varint.GROUP
            ),
        )
        doc_id = pa.array(
            index["doc_id"][doc_slice].copy(), mask=~index["has_id"][doc_slice]
        )
        ids = unflatten_lists(
            rank_to_id.take(ranks), lengths_to_offsets(counts[doc_slice])
        )
        yield pa.record_batch(
            {"doc_id": doc_id, "start": start + token_offsets[doc_slice], "ids": ids}
        )


def _control_offsets(counts: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(-(-counts // varint.GROUP))
