"""Token counts by distinct words against the library's own encoding of whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tessa.llm.token_counts import count_tokens, document_token_counts
from tests.conftest import data_root

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Odd texts made up for the tests.
TEXTS = ["", None, " ", "  ", "a", " a", "a ", "a  ", "  a   b ", "\n", "a\nb \n c\t", "▁", "▁a ▁ b▁", "<s> </s><unk>x <0x0A>", "naïve ﬁ É 漢字 かな 🙂🙂",
         "\x00 \x7f a\x85b c", "word " * 5000, "x" * 3000, "The the THE the", "the The", "12,5% — 'll re' don't", "     " * 30]


def test_counts_equal_the_library(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(["the", "ing", "X", " ", " ", "  ", "\n", "é", "漢", ",", "▁"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(t, 1, None if k == 5 else k // 2) for k, t in enumerate(texts)]
    model = SentencePieceProcessor(model_file=MODEL)
    want = sorted((str(d), len((t or "").encode()), n := len(model.encode(t or "")), n > 20) for t, _, d in rows)
    df = spark.createDataFrame(rows, "text string, slice int, doc_id long").repartition(3)
    for group in (7, 2_000_000):
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(df, MODEL, 20, group).collect()) == want


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL, 5).count() == 0


def test_whole_table(spark):
    root = data_root("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, root).collect()}
    model = SentencePieceProcessor(model_file=MODEL)
    assert got == {d: len(ids) for d, ids in zip(texts, model.encode(list(texts.values())), strict=True)}


def test_a_model_whose_pieces_cross_words_is_refused(monkeypatch):
    from tessa.llm import token_counts

    class Crossing:
        def __init__(self, model_file):
            self.pieces = ["▁of", "of▁the"]

        def get_piece_size(self):
            return 2

        def id_to_piece(self, i):
            return self.pieces[i]

    monkeypatch.setattr(token_counts, "SentencePieceProcessor", Crossing)
    with pytest.raises(ValueError, match="hold the end of a word"):
        token_counts.piece_model.__wrapped__("made-up.model")
