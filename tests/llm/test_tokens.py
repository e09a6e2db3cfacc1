"""Token files and packed sequences against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessa.llm.packing import best_fit, exchange, pack_documents
from tessa.llm.token_files import read_token_files, write_token_files
from tessa.llm.token_ids import WordTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Odd texts made up for the tests.
TEXTS = ["It's a test, isn't it? 12,5% — naïve Éá  x y\x1cz", "", None, " \n", "a<|endoftext|>b <|startoftext|>", "İstanbul ΣΑΣ ß ﬁ",
         "漢字 かな 'sll 're' don't'", "é ́a o.. o., x,", "word " * 5000, "x" * 3000, "it's a TEST, isn't it?", "\x00 \x85 a\x85b", "a" * 5 + " ퟿🙂🙂"]


def expected(end):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_by_word_ids_equal_the_tokenizers():
    encoder = WordTokenizer(TOKENIZER, keep=20)
    for _ in range(2):
        assert [[*ids, 1] for ids in (x.tolist() for x in encoder.encode(TEXTS))] == expected(1)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(t, "x", 100 - k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "text string, start string, doc_id long")


def test_token_files_round_trip(spark, docs, tmp_path):
    folder = str(tmp_path / "tokens")
    manifest = write_token_files(docs, folder, TOKENIZER, end_id=1)
    got = [tuple(r) for r in read_token_files(manifest, folder).orderBy("doc_id").collect()]
    want, start = [], 0
    for k, ids in reversed(list(enumerate(expected(1)))):
        want.append((100 - k, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want
    empty = write_token_files(docs.limit(0), folder, TOKENIZER, end_id=1)
    assert read_token_files(empty, folder).count() == 0


def test_packing_keeps_every_token(docs):
    rows = pack_documents(docs.unionAll(docs), TOKENIZER, room=512, block=8).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, ids in enumerate(expected(0)):
        pieces = [(n, at, len(ids[at:at + 512]), crc(ids[at:at + 512])) for n, at in enumerate(range(0, len(ids), 512))]
        assert sorted(by_doc[100 - k]) == sorted(pieces * 2)
    for own in by_sequence.values():
        own.sort()
        assert sum(n for _, n in own) <= 512
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False)) and own[0][0] == 0
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_many_equal_rows_never_overfill_a_sequence(spark):
    rows = spark.createDataFrame([(1, "word " * 300)] * 60, "doc_id long, text string")
    fills = pack_documents(rows, TOKENIZER, room=512, block=8).groupBy("sequence_id").sum("length").collect()
    assert len(fills) == 60 and {r[1] for r in fills} == {301}


def test_exchanges_empty_sequences():
    assert len(exchange([[0, 1], [2, 3], [4, 5]], [6, 1, 6, 1, 3, 3], 10)) == 2
    rng = random.Random(1)
    for _ in range(40):
        lengths = [rng.randrange(1, 101) for _ in range(60)]
        first = best_fit(lengths, 100)
        packed = exchange([list(b) for b in first], lengths, 100)
        assert len(packed) <= len(first)
        assert sorted(i for b in packed for i in b) == list(range(60))
        assert all(sum(lengths[i] for i in b) <= 100 for b in packed)
