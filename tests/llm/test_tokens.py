import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from swimshed.llm.queries import piece_ids
from swimshed.llm.tokens import decode_documents, encode_documents, load_tokenizer
from tests.llm.support import create_documents_df, collect_sorted, generate_text


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(scores, byte_fallback=True):
    """Build a serialized SentencePiece unigram model from a mapping of pieces to scores."""
    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)),
    ]
    pieces += [(text, score, 1) for text, score in scores.items()]
    serialized_pieces = (
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    return b"".join(field(1, piece) for piece in serialized_pieces) + field(
        2, bytes([0x18, 1, 0x98, 2, byte_fallback])
    )


def test_query_token_ids_match_sentencepiece(spark, corpus_dir, corpus_texts, library):
    rows = collect_sorted(piece_ids(spark, corpus_dir))
    assert [row.ids for row in rows] == library.encode(corpus_texts)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_round_trip_on_edge_cases_and_long_texts(spark, tokenizer, library):
    texts = [
        None,
        "",
        " ",
        "  a   b  ",
        "<s>\r\n\t\0",
        "泳ぐ 🦭 é",
        " " * 999,
        "a" * 5001,
        generate_text(1, 800_000),
        "a▁b",
    ]
    encoded_df = encode_documents(create_documents_df(spark, texts), tokenizer)
    rows = collect_sorted(decode_documents(encoded_df, tokenizer))
    assert [row.ids for row in rows] == library.encode([text or "" for text in texts])
    assert [row.text for row in rows] == ["", *texts[1:-1], "a b"]
    assert [row.round_trip for row in rows] == [True] * 9 + [False]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \r\n-=.aeinrst▁", max_size=60), min_size=1, max_size=8
    )
)
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 130) | st.integers(259, 31_999), max_size=6))
def test_decode_matches_sentencepiece(tokenizer, library, ids):
    assert tokenizer.decode(
        pa.array([ids, None], pa.list_(pa.int32()))
    ).to_pylist() == [library.decode(ids), ""]


def test_decode_rejects_out_of_vocabulary_ids(tokenizer):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        tokenizer.decode(pa.array([[32_000]]))


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    rng = random.Random(7)
    scores = {
        piece: -rng.uniform(1, 9) for piece in "▁ a b c ab bc abc ca ▁a ▁bc cab".split()
    }
    (tmp_path / "own.model").write_bytes(make_unigram_model(scores))
    texts = ["".join(rng.choices("abc é", (5, 5, 5, 2, 1), k=30)) for _ in range(200)]
    expected = SentencePieceProcessor(model_proto=make_unigram_model(scores)).encode(
        texts
    )
    assert (
        load_tokenizer("own.model", str(tmp_path)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "own.model").write_bytes(
        make_unigram_model({"a": -1}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        load_tokenizer("own.model", str(tmp_path))
