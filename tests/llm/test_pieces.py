import os

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cadence.llm.pieces import decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def by_score():
    """The same pieces in the library's own highest-score (unigram) mode."""
    model = sentencepiece_model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_round_trip_and_best_scores(spark, prose, by_score):
    words = "Hello world, the segmentation of unbelievably long words in 2024: naïve façade über straße мир 東京 hello's".split()
    texts = [prose(i, i % 70) for i in range(60)] + [" ".join(words[k:] + words[:k]) for k in range(len(words))]
    odd = [None, "", " ", "   ", "\n", " a  b   c ", "a▁b", "▁", "🙂\x00\t", "x" * 20_000, "word " * 60_000]
    rows = list(enumerate(texts + odd))
    got = {r.doc_id: (r.ids, r.text) for r in decode_pieces(encode_pieces(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids"), MODEL), MODEL).collect()}
    assert {i: t for i, (_, t) in got.items()} == {i: t or "" for i, t in rows}
    score = lambda ids: sum(by_score.get_score(i) for i in ids)
    for i, text in enumerate(texts):
        if text:
            expected = by_score.encode(text)
            assert got[i][0] == expected or (score(got[i][0]) >= score(expected) - 1e-3 and 0 not in got[i][0])
    assert got[len(texts)][0] == got[len(texts) + 1][0] == []


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
