"""Encode and decode text with a SentencePiece model."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tradeloom.llm.arrays import (
    strings_to_buffers,
    flatten_lists,
    unflatten_lists,
    strings_from_buffers,
)
from tradeloom.llm.chunk_table import TABLE_BYTES, Encoder, chunk_encoder
from tradeloom.llm.documents import add_struct_columns, sanitize_text
from tradeloom.llm.tasks import make_batch_udf, share
from tradeloom.llm.token_ids import pack_ids

MARKER = "▁"

# Appending these bytes to a serialized model overrides its normalizer (field 3), disabling the character map (2),
# dummy prefix (3) and whitespace removal (4). Chunks come from already normalized text, so they need none of these.
_NO_NORMALIZATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    add_begin: bool = True,
    add_end: bool = True,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add an ``ids`` column matching the sentencepiece library's encoding of the full text, without sampling.

    Each distinct word, including its whitespace markers, is segmented once; see ``chunk_encoder``. Models with pieces
    that cross word boundaries are rejected. Null or empty text produces only the requested BOS and EOS ids.

    Each row, including duplicates, is encoded independently with no truncation. Empty input returns an empty
    DataFrame. An existing ``ids`` column is overwritten.
    """
    encode = _build_encoder(documents, model_file, add_begin, add_end, table_bytes)
    return documents.withColumn(
        "ids",
        make_batch_udf(documents.sparkSession, encode, "array<int>")(sanitize_text()),
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Control ids and nulls decode to the empty string."""
    spark = encoded_df.sparkSession
    return encoded_df.withColumn(
        "decoded",
        make_batch_udf(spark, _build_decoder(spark, model_file), "string")("ids"),
    )


def round_trip_pieces(
    documents: DataFrame,
    model_file: str,
    packed: bool = False,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add ``ids`` as in ``encode_pieces``, including BOS and EOS, along with their ``decoded`` text.

    Each text is encoded once, whereas chaining ``encode_pieces`` and ``decode_pieces`` in one plan makes Spark
    re-encode it for every reference to the ids. If ``packed`` is set, ids are returned as little-endian uint32 bytes.
    """
    spark = documents.sparkSession
    encode = _build_encoder(documents, model_file, True, True, table_bytes)
    decode = _build_decoder(spark, model_file)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return pa.StructArray.from_arrays(
            [pack_ids(ids) if packed else ids, decode(ids)], ["ids", "decoded"]
        )

    schema = f"ids {'binary' if packed else 'array<int>'}, decoded string"
    return add_struct_columns(
        documents, make_batch_udf(spark, round_trip, schema)(sanitize_text())
    )


def _build_encoder(
    documents: DataFrame,
    model_file: str,
    add_begin: bool,
    add_end: bool,
    table_bytes: int,
) -> Encoder:
    segmenter = _SentencePieceSegmenter(SentencePieceProcessor(model_file=model_file))
    prefix_ids = [segmenter.model.bos_id()] * add_begin
    suffix_ids = [segmenter.model.eos_id()] * add_end
    if -1 in prefix_ids + suffix_ids:
        raise ValueError(
            f"{model_file} does not define the begin or end id that was asked for."
        )
    return chunk_encoder(documents, segmenter, prefix_ids, suffix_ids, table_bytes)


def _build_decoder(
    spark: SparkSession, model_file: str
) -> Callable[[pa.Array], pa.Array]:
    model = share(spark, SentencePieceProcessor(model_file=model_file))

    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        rows = np.split(ids.to_numpy(), offsets[1:])[:-1]
        return pa.array(
            [model.value.decode(row.tolist()) if len(row) else "" for row in rows],
            pa.string(),
        )

    return decode


class _SentencePieceSegmenter:
    """Segmenter that splits normalized text before each run of whitespace markers.

    Consecutive markers stay in one chunk because models have pieces for indentation.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        if MARKER not in pieces or any(
            MARKER in piece.lstrip(MARKER) for piece in pieces
        ):
            raise ValueError(
                "The model's pieces can cross white space, so its words cannot be segmented one by one."
            )
        self.model = model
        self._verbatim = SentencePieceProcessor(
            model_proto=model.serialized_model_proto() + _NO_NORMALIZATION
        )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(
            pa.array(
                [self.model.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        )
        first_byte, second_byte, third_byte = MARKER.encode()
        is_chunk_start = np.zeros(len(data) + 1, bool)
        is_chunk_start[:-3] = (
            (data[:-2] == first_byte)
            & (data[1:-1] == second_byte)
            & (data[2:] == third_byte)
        )
        is_chunk_start[3:] &= ~is_chunk_start[:-3]
        is_chunk_start[offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        return unflatten_lists(
            strings_from_buffers(data, chunk_offsets),
            np.searchsorted(chunk_offsets, offsets),
        )

    def segment(self, chunks: list[str]) -> list[list[int]]:
        return self._verbatim.encode(chunks, num_threads=1)
