"""Encode text with a Hugging Face tokenizer that discards whitespace."""

import codecs
import os
from collections.abc import Callable, Sequence
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tradeloom.llm.arrays import (
    strings_to_buffers,
    interleave,
    unflatten_lists,
    strings_from_buffers,
)
from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.tasks import make_batch_udf, share
from tradeloom.llm.token_ids import concat_chunk_ids
from tradeloom.llm.word_cache import WordCache

_PROBE_TEXT = " It's  42,\tas\r\nthey\vsay\f(twice). "

# The overhead of a tokenizer call matches the cost of encoding a word, so batch words and delimit them with a marker.
_WORDS_PER_CALL = 512
_MARKER = "~"

# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,;:!?"

# Byte-level vocabularies map printable non-space bytes to themselves and all other bytes to code points from 256 up.
_spare_code_points = count(256)
_BYTE_TO_UNICODE = "".join(
    chr(byte if chr(byte).isprintable() and byte != 32 else next(_spare_code_points))
    for byte in range(256)
)


def encode_words(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    end_ids: Sequence[int] = (),
    cache_size: int = 2**21,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, encoded without special tokens and followed by ``end_ids``.

    Null or empty text yields only ``end_ids``. No shuffle is required, and each worker caches the ids of up to
    ``cache_size`` words. Raises ``ValueError`` if the tokenizer treats whitespace as more than a separator.
    """
    shared_encoder = share(
        documents_df.sparkSession, _WordEncoder(tokenizer, cache_size)
    )

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        return concat_chunk_ids(
            pc.ascii_split_whitespace(texts), shared_encoder.value.ids_of, after=end_ids
        )

    return documents_df.withColumn(
        "ids",
        make_batch_udf(documents_df.sparkSession, encode_batch, "array<int>")(
            sanitize_text()
        ),
    )


class _WordEncoder:
    """Encodes individual words and caches the results.

    Many tokenizers preprocess a plain word only by lowercasing it and splitting off its punctuation. If a probe detects
    this, "Word," and "word" share a cache entry and plain words go directly to the model, halving the tokenizer's work.
    """

    def __init__(self, tokenizer: Tokenizer, cache_size: int) -> None:
        per_word_ids = np.concatenate(
            [_encode_text(tokenizer, word) for word in _PROBE_TEXT.split()]
        )
        if tokenizer.truncation or not np.array_equal(
            _encode_text(tokenizer, _PROBE_TEXT), per_word_ids
        ):
            raise ValueError("The tokenizer does not encode each word on its own.")
        self._tokenizer = tokenizer
        self._cache = WordCache(cache_size)
        self._marker = _encode_text(tokenizer, _MARKER)

        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        fast_path_ids = self._directly(
            [_LETTERS.lower(), _MARKS, "word", ","]
        ).flatten()
        self._splits_plain_words = np.array_equal(
            fast_path_ids, _encode_text(tokenizer, f"{_LETTERS}{_MARKS} Word,")
        )

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        is_plain = self._are_plain(words)
        words = pc.if_else(is_plain, pc.utf8_lower(words), words)
        data, offsets = strings_to_buffers(words)
        chunk_offsets = np.repeat(offsets, 2)[1:]
        chunk_offsets[1::2][is_plain] = (
            offsets[:-1] + pc.binary_length(pc.ascii_rtrim(words, _MARKS)).to_numpy()
        )[is_plain]
        chunks = unflatten_lists(
            strings_from_buffers(data, chunk_offsets).view(pa.string()),
            2 * np.arange(len(offsets)),
        )
        return concat_chunk_ids(
            chunks,
            lambda unique_chunks: self._cache.ids_of(unique_chunks, self._encode),
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        return (
            np.asarray(pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$"))
            & self._splits_plain_words
        )

    def _encode(self, chunks: pa.Array) -> pa.ListArray:
        def encode_in_batches(
            words: pa.Array, encode: Callable[[Sequence[str]], pa.ListArray]
        ) -> pa.ListArray:
            batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
            return pa.concat_arrays(
                [pa.array([], pa.list_(pa.int32())), *map(encode, batches)]
            )

        is_plain = self._are_plain(chunks)
        non_plain_ids = encode_in_batches(chunks.filter(~is_plain), self._in_full)
        return interleave(
            non_plain_ids,
            encode_in_batches(chunks.filter(is_plain), self._directly),
            is_plain,
        )

    def _in_full(self, words: Sequence[str]) -> pa.ListArray:
        ids = _encode_text(self._tokenizer, f" {_MARKER} ".join([*words, ""]))
        marker_positions = (
            np.flatnonzero(ids == self._marker) if len(self._marker) == 1 else []
        )
        if len(marker_positions) != len(words):
            return pa.array(
                [_encode_text(self._tokenizer, word) for word in words],
                pa.list_(pa.int32()),
            )
        return unflatten_lists(
            np.delete(ids, marker_positions),
            np.append(0, marker_positions - np.arange(len(words))),
        )

    def _directly(self, words: Sequence[str]) -> pa.ListArray:
        byte_level_text, _ = codecs.charmap_decode(
            " ".join(words).encode(), None, _BYTE_TO_UNICODE
        )
        ids = _encode_text(
            self._model, byte_level_text.replace(_BYTE_TO_UNICODE[ord(" ")], " ")
        )
        return unflatten_lists(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    # Only the batch API can skip computing offsets, but by default it starts one thread per core in every task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )
