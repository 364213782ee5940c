"""Piece encoding against the SentencePiece library in its unigram mode, exact round trips, and token counts."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as pb

from restock.llm.piece_codec import PieceEncoder, decode, piece_spellings, with_decoded_text, with_piece_ids
from restock.llm.pieces import PieceVocabulary
from restock.llm.token_counts import with_token_counts

# Texts made up for the test.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "", None, "  two  spaces   three ", "line\nbreak\n\n x\n", "▁mark in▁ ▁text▁▁",
    "naïve Straße 日本語テキスト \U0001f600\U0001f9ea", "aaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000, "\x00\x01 control\tand\r\n", "internationalisation unquestionably",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_best_path_is_the_librarys(model):
    vocabulary = PieceVocabulary.load(model)
    proto = pb.ModelProto.FromString(model)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for p in proto.pieces:
        if p.piece in vocabulary.pieces:
            p.score = vocabulary.pieces[p.piece][1]
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    encoder, spellings = PieceEncoder(vocabulary), piece_spellings(vocabulary)
    score = {i: s for i, s in vocabulary.pieces.values()}
    for text in ["The quick brown fox jumps over the lazy dog.", "internationalisation unquestionably", "erorwhed thntingon", "Straße über"]:
        [ours], theirs = encoder.encode([text]), library.encode(text)
        assert sum(score[i] for i in ours) == pytest.approx(sum(score[i] for i in theirs), abs=1e-3)
        assert decode(ours, spellings) == library.decode(theirs) == text


def test_round_trip_and_counts(spark, model):
    vocabulary = PieceVocabulary.load(model)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids string")
    rows = with_token_counts(with_decoded_text(with_piece_ids(docs, vocabulary), vocabulary), vocabulary).collect()
    assert {r.doc_id: r.decoded_text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert [r.token_counts.n_tokens for r in rows] == [len(r.piece_ids) for r in rows]
    assert with_token_counts(with_piece_ids(docs.limit(0), vocabulary), vocabulary).count() == 0
