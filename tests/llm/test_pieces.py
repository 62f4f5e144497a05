import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS
from wardline.llm import queries
from wardline.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces

LONG_WORDS = ["a" * 1001, " " * 700 + "x", "inter" * 300, "aeeaa" * 99 + "ea" * 200]


@pytest.fixture(scope="module")
def content(tokenizer_dir) -> bytes:
    return (tokenizer_dir / queries.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return SentencePieceModel(content)


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.text(max_size=30) | st.text("aeinst  ▁-=.\n1é中", max_size=60), max_size=6
    )
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    decoded = model.decode(ids).cast(pa.string()).to_pylist()
    assert decoded == [library.decode(token_ids) for token_ids in ids.to_pylist()]


def test_long_word_encodings_match_sentencepiece(model, library):
    texts = [*LONG_WORDS, *("a" * n + "e" * (300 - n) for n in range(1, 30))]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(content, byte_fallback):
    # Reuse the vocabulary with synthetic scores that sum without floating-point rounding error.
    unigram = ModelProto.FromString(content)
    rng = random.Random(0)
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del unigram.pieces[3:259]
    for piece in unigram.pieces:
        piece.score = -rng.randrange(8, 80) / 4
    texts = [
        "".join(rng.choices("aeinrst  th😀ༀ", k=40)) for _ in range(300)
    ] + LONG_WORDS
    content = unigram.SerializeToString()
    expected = SentencePieceProcessor(model_proto=content).encode(texts)
    assert SentencePieceModel(content).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip(odd_documents, model, library):
    encoded_df = encode_pieces(odd_documents, model)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [(doc_id, library.encode(text), True) for doc_id, text in texts]
    assert_same_rows(encoded_df.drop("n_tokens"), expected)
    assert_same_rows(decode_pieces(encoded_df, model), texts)


def test_decodes_edge_case_token_ids(spark, model):
    rows = [(1, None), (2, [1, 272, 2]), (3, [272, None, 99_999]), (4, [3 + 0xFF])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert_same_rows(decoded_df, [(1, ""), (2, "the"), (3, "the ⁇  ⁇ "), (4, "�")])


def test_empty_table(no_documents, model):
    assert decode_pieces(encode_pieces(no_documents, model), model).collect() == []


def test_query_matches_sentencepiece(spark, sample_folder, library):
    input_rows = queries.read_table(spark, sample_folder, "documents").collect()
    expected = [(row.doc_id, library.encode(row.text), True) for row in input_rows]
    assert_same_rows(
        queries.piece_encodings(spark, sample_folder).drop("n_tokens"), expected
    )
