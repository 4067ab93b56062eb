"""Tests for SentencePiece encoding and decoding, using the library's ids as the reference."""

import struct
from itertools import cycle, islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farelens.llm import queries
from farelens.llm.piece_model import PieceModel
from farelens.llm.sentence_pieces import decode_texts, encode_texts
from farelens.llm.token_batches import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.support import assert_rows, frame

# Synthetic unigram vocabulary for which greedy longest-match tokenization is often suboptimal.
SCORES = {
    "▁": -3,
    "a": -4,
    "b": -4.25,
    "c": -5.5,
    "ab": -5.125,
    "bc": -3.0625,
    "abc": -9.5,
}
SCORES |= {"▁a": -4.03125, "ca": -6.015625, "cab": -6.5, "aaa": -7.75, "b▁c": -5}


def build_unigram_model(scores, kind=1):
    """Return a serialized model with the given piece scores and no normalization rules."""

    def serialize_piece(text, score, kind):
        encoded = text.encode()
        body = (
            bytes([10, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 21, score, 24, kind)
        )
        return bytes([10, len(body)]) + body

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, kind) for entry in scores.items()
    )


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def merging(path):
    return PieceModel(Path(path).read_bytes())


def test_sample_documents_match_library_ids_and_round_trip(spark, data_dir, merging):
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, merging.processor.encode(text)) for doc_id, text in docs]
    actual = queries.sentence_piece_ids(spark, data_dir).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in encoded
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.text() | st.text(" ▁\nathein=-.é", max_size=120))
def test_best_path_encoding_matches_library_bpe(merging, text):
    normalized = merging.processor.normalize(text)
    assert list(merging.encode(normalized)) == merging.processor.encode(text)


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("abc▁", max_size=70))
def test_unigram_segmentation_maximizes_score(text):
    best_scores = [0]
    for end in range(1, len(text) + 1):
        candidates = [piece for piece in SCORES if text[:end].endswith(piece)]
        best_scores.append(
            max(best_scores[end - len(piece)] + SCORES[piece] for piece in candidates)
        )
    pieces = list(PieceModel(build_unigram_model(SCORES)).best_pieces(text))
    assert "".join(pieces) == text and sum(map(SCORES.get, pieces)) == best_scores[-1]


def test_emits_pieces_incrementally_from_unbounded_input(merging):
    consumed = []
    characters = (
        consumed.append(character) or character for character in cycle("thestreaming")
    )
    pieces = list(islice(merging.best_pieces(characters), 500))
    assert len(consumed) - len("".join(pieces)) < 48


def test_unigram_model_without_byte_fallback_matches_library(spark, tmp_path):
    (tmp_path / "small.model").write_bytes(build_unigram_model(SCORES))
    processor = SentencePieceProcessor(model_proto=build_unigram_model(SCORES))
    texts = ["abcab  cabc", "xy", "z", "ab xyz第 cx", "", "cab cab cabcabc" * 9]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    encoded_df = encode_texts(docs_df, f"{tmp_path}/small.model")
    assert_rows(encoded_df, enumerate(processor.encode(texts)))


def test_edge_case_rows_round_trip(spark, path):
    docs_df = (
        add_colliding_columns(documents(spark, make_edge_case_rows()))
        .selectExpr("*", "1 AS ids")
        .coalesce(2)
    )
    decoded_df = decode_texts(encode_texts(docs_df, path), path).drop("ids")
    assert_rows(
        check_and_drop_colliding_columns(decoded_df),
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )


def test_decodes_edge_case_ids(spark, path, merging):
    word_id = merging.ids["▁word"]
    byte_id = merging.processor.piece_to_id("<0xE2>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, None, word_id, 2], "word word"),
        ([word_id, -1, 99_999], "word ⁇  ⁇ "),
        ([byte_id, word_id], "\ufffd word"),
    ]
    ids_df = frame(spark, "ids array<int>", [(ids,) for ids, _ in cases]).coalesce(1)
    assert_rows(decode_texts(ids_df, path), cases)


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user"):
        PieceModel(
            build_unigram_model(SCORES) + build_unigram_model({"<tag>": 0}, kind=4)[16:]
        )
