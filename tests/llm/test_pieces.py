"""Max-plus segmentation against the SentencePiece library's own Viterbi search."""

from __future__ import annotations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as format

from lexirank.llm.pieces import decode_pieces, encode_pieces, piece_encoder
from lexirank.llm.tokens import tokenizer_path

PATH = tokenizer_path("piece_bpe_32k.model")

# Made-up texts with odd spaces, rare characters and long runs without spaces.
TEXTS = [None, "", " ", "  two  spaces ", "Hello world, naïve café\n\ttabs", "日本語のテキスト 😀 ͸", "x" * 500,
         "thention ofthstion " * 40, "日本語テキスト処理" * 60, "a" + " " * 70 + "b"]


@pytest.fixture(scope="module")
def library():
    """The same pieces and scores, searched as a unigram model."""
    model = format.ModelProto()
    with open(PATH, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def score(ids, text):
    own = piece_encoder(PATH)
    known = set(own.bytes)
    scores = dict(own.vocabulary.values())
    return sum(scores[i] for i in ids if i not in known)


@pytest.mark.parametrize("chunk", [32_768, 50, 19])
def test_scores_and_round_trip(spark, library, chunk):
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (7, TEXTS[7])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    encoded = encode_pieces(docs, PATH, chunk=chunk)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert encoded.count() == len(rows)
    for doc, text in rows:
        if text:
            ids = np.frombuffer(got[doc], np.uint32).tolist()
            want = library.encode(text)
            assert score(ids, text) == score(want, text)
    back = sorted(map(str, decode_pieces(encoded, PATH).drop("ids").collect()))
    assert back == sorted(map(str, docs.select("doc_id", "text").collect()))
    at_once = encode_pieces(docs, PATH, chunk=chunk, decoded=True)
    assert sorted(map(str, at_once.select("doc_id", "text").collect())) == back
    assert {r.doc_id: r.ids for r in at_once.collect()} == got


def test_no_rows(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
