import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id
from tests.support.compare import get_executed_plan
from tradeloom.llm.queries import PIECE_MODEL, WORD_MODEL, get_tokenizer_path
from tradeloom.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from tradeloom.llm.word_tokens import encode_words
from tradeloom.session import default_settings


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.mark.parametrize("table_bytes", [0, 2_000, 2**20])
def test_encode_pieces_matches_sentencepiece_for_any_table_size(
    odd_documents, model_file, table_bytes
):
    model = SentencePieceProcessor(model_file=model_file)
    expected = [
        model.encode(text or "", add_bos=True, add_eos=True) for text in EDGE_CASE_TEXTS
    ]
    result = decode_pieces(
        encode_pieces(odd_documents, model_file, table_bytes=table_bytes), model_file
    )
    assert collect_by_doc_id(result, "ids", "decoded") == [
        (ids, model.decode(ids)) for ids in expected
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_matches_sentencepiece_and_encodes_once(
    odd_documents, model_file, packed
):
    model = SentencePieceProcessor(model_file=model_file)
    encoded = [
        model.encode(text or "", add_bos=True, add_eos=True) for text in EDGE_CASE_TEXTS
    ]
    expected = [
        (struct.pack(f"<{len(ids)}I", *ids) if packed else ids, model.decode(ids))
        for ids in encoded
    ]
    result = round_trip_pieces(odd_documents, model_file, packed)
    assert collect_by_doc_id(result, "ids", "decoded") == expected
    assert get_executed_plan(result).count("<lambda>(") == 1


def test_bos_and_eos_are_optional_and_encoding_avoids_shuffle(table, model_file):
    encoded = encode_pieces(
        table([None, "a"]), model_file, add_begin=False, add_end=False
    )
    assert [len(ids) for ids in collect_by_doc_id(encoded, "ids")] == [0, 1]
    assert "Exchange" not in get_executed_plan(encoded)


def test_null_or_empty_ids_decode_to_empty_string(spark, model_file):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [1, None, 2])], "doc_id long, ids array<int>"
    )
    assert collect_by_doc_id(decode_pieces(df, model_file), "decoded") == ["", "", ""]


def test_rejects_model_with_pieces_crossing_word_boundaries(
    table, model_file, tmp_path
):
    model_proto = SentencePieceProcessor(model_file=model_file).serialized_model_proto()
    altered_path = tmp_path / "altered.model"
    altered_path.write_bytes(
        model_proto.replace("▁between".encode(), "bet▁ween".encode())
    )
    with pytest.raises(ValueError, match="cross white space"):
        encode_pieces(table([]), str(altered_path))


@pytest.mark.parametrize("remembered_words", [4, 2**20])
def test_encode_words_matches_tokenizer_for_any_cache_size(
    spark, table, remembered_words
):
    tokenizer, texts = Tokenizer.from_file(get_tokenizer_path(WORD_MODEL)), [
        *EDGE_CASE_TEXTS,
        "a ~ b~ ~~",
        "a",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "".join(random.Random(seed).choices("aAzÉßµª×.,!?'s1   ", k=300))
        for seed in range(10)
    ]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            collect_by_doc_id(
                encode_words(table(texts), tokenizer, [2], remembered_words), "ids"
            )
            == expected
        )


def test_rejects_tokenizer_that_encodes_whitespace(table):
    with pytest.raises(ValueError, match="each word on its own"):
        encode_words(
            table([]), Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        )
