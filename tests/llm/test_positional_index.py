"""Phrase search against a scan of the word lists."""

import hashlib
import random
import re

from tessa.llm.positional_index import build_index, contamination, find_phrases


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def test_contamination_equals_a_scan(spark):
    rng = random.Random(2)
    vocabulary = ["a", "b", "c", "É", "x1", "long"]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(n))) for k, n in enumerate([3, 4, 9, 20, 2, 6])] + [(10, "..."), (11, None), (4, "x1 É x1 É x1")]
    docs = [(k, ", ".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 40, 400])))) for k in range(60)]
    docs += [(100, None), (101, items[3][1].upper()), (102, f"{items[3][1]} {'z ' * 400}")]
    df = spark.createDataFrame([(t, d, "x") for d, t in docs], "text string, doc_id long, item_id string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: tuple(r)[1:] for r in contamination(df, bench, window=5).collect()}
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            seq = words(item)
            n = min(5, len(seq))
            for window in {tuple(seq[i:i + n]) for i in range(len(seq) - n + 1)} if n else ():
                for i in range(len(own) - n + 1):
                    if tuple(own[i:i + n]) == window:
                        hit.update(range(i, i + n))
                        names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert got[doc] == (len(own), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(own)), doc


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "alpha x beta y gamma"), (2, "gamma x x beta alpha"), (3, "alpha beta x x x x gamma"), (4, "gamma"), (5, "alpha beta")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", "alpha beta gamma")], "item_id string, text string")
    found = {r.doc_id: [(m.start, m.end) for m in r.matches] for r in find_phrases(build_index(docs), items, within=5).collect()}
    assert found == {1: [(0, 5)], 2: [(0, 5)], 3: [], 4: [], 5: []}
    assert contamination(docs.limit(0), items).count() == 0
