"""Test SentencePiece BPE encoding and decoding against the reference library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from keytally.llm.piece_model import load_piece_model
from keytally.llm.pieces import decode_documents, encode_documents, encode_texts
from keytally.llm.queries import PIECE_MODEL
from keytally.llm.tables import resolve_tokenizer_path
from keytally.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import create_df, sorted_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        resolve_tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )


@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_encoding_and_decoding_random_texts_matches_sentencepiece(
    model, library, cache_bytes
):
    rng = random.Random(cache_bytes)
    cache = WordCache(cache_bytes)
    for alphabet in [
        "a",
        " ",
        "ab ",
        "=-. \n",
        "theingr ",
        "aé▁ \t\0日本𠜎🙂\ufffd<s>",
    ] * 2:
        sizes = [*range(40), 127, 128, 129, 130, 500, 0]
        texts = ["".join(rng.choices(alphabet, k=size)) for size in sizes]
        ids = encode_texts(pa.array(texts), model, cache)
        assert ids.to_pylist() == library.encode(texts)
        assert model.decode(ids).to_pylist() == library.decode(ids.to_pylist())


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    candidate_ids = [0, 1, 2, 28705, 259] * 20 + [*range(3, 400)]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(3_000)]
    assert model.decode(pa.array(id_lists)).to_pylist() == library.decode(id_lists)


def test_document_round_trip_matches_sentencepiece(spark, model, library):
    long_text = generate_text(random.Random(0), 30_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text.replace(" ", "")]),
        (4, "one"),
        (None, "no id"),
    ]
    id_lists = [library.encode(text or "") for _, text in rows]
    expected = sorted_rows(
        (row[0], len(ids), ids, library.decode(ids)) for row, ids in zip(rows, id_lists)
    )
    tokens_df = encode_documents(make_documents_df(spark, rows), model, decoded=True)
    assert sorted_rows(tokens_df) == expected
    assert sorted_rows(decode_documents(tokens_df, model)) == [
        (row[0], row[3]) for row in expected
    ]


def test_null_ids_decode_to_empty_string(spark, model):
    tokens_df = create_df(
        spark, [(1, None), (2, []), (3, [None, 264])], "doc_id BIGINT, ids ARRAY<INT>"
    )
    assert sorted_rows(decode_documents(tokens_df, model)) == [
        (1, ""),
        (2, ""),
        (3, "a"),
    ]


def test_rejects_unsupported_model(tmp_path, library):
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="white space kept"):
        load_piece_model(str(tmp_path / "other.model"))
