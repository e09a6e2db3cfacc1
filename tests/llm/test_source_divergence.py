"""Distances between sources against sums over single terms with Python's integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tessa.llm.source_divergence import divergence, level_sums, shares, source_divergence
from tests.conftest import data_root

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, least, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: counts[la, s] for la, s in counts if la == lang}

        def p(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // total for t in kept}

        own, whole = p(groups[source]), p(sum(groups.values(), Counter()))
        pairs = [(sum(abs(own[t] - q[t]) for t in kept), s) for s in groups if s != source for q in [p(groups[s])]]
        terms = [(own[t] - whole[t], t) for t in kept if groups[source][t] and own[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found) if part == "pair" or k < top]
    return sorted(out)


def test_small_corpora_equal_brute_force(spark):
    rng = random.Random(9)
    words = ["the", "The", "and", "É", "é", "x1y", "漢字", "don't", "zz", "\x00a", "ÿ-b", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choice(words[:rng.randrange(1, len(words))]) for _ in range(rng.randrange(30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", "", None])) for _ in range(400)]
    rows += [("word", "rare", "a"), (None, "rare", "b"), ("", "rare", "c"), (None, "single", None)]
    df = spark.createDataFrame([(1, *r, "k") for r in rows], "n int, text string, lang string, source string, term string").repartition(4)
    want = brute_force(rows, 10, 7)
    for block_rows in (20, 200_000):
        assert sorted(tuple(r) for r in divergence(df, 10, 7, block_rows).collect()) == want


def test_documents_equal_brute_force(spark):
    root = data_root("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(tuple(r) for r in source_divergence(spark, root).collect()) == brute_force(rows, 30, 50)


def test_products_over_many_blocks_and_large_counts():
    rng = np.random.default_rng(4)
    p = rng.integers(1, 10 ** 9, (600, 70)) * rng.integers(0, 2, (600, 70)) + 1
    assert (level_sums(p) == np.abs(p[:, :, None] - p[:, None]).sum(axis=0)).all()
    n = np.array([0, 10 ** 14, 3 * 10 ** 14])
    assert shares(n, 4 * 10 ** 14, 3).tolist() == [1 + 10 ** 9 * (int(x) + 5) // (4 * 10 ** 14 + 15) for x in n]


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
