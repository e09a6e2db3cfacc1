"""Similarity classes against a brute-force comparison of all pairs."""

import random

from corpus_pipeline import without_near_duplicates
from tessa.llm.similar_sets import similarity_classes


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(s), root[d]) for d, s in sets.items()}


def test_classes_equal_brute_force_with_small_blocks(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([4, 9, 11, 30, 90]))]
        for _ in range(9):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    passage = [rng.choice(words) for _ in range(40)]  # many documents quote it, at different lengths of their own
    rows += [(len(rows) + k, " ".join(passage + [rng.choice(words) for _ in range(k)])) for k in range(0, 45, 3)]
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    rows += [(len(rows), rows[3][1].upper()), (len(rows) + 1, None), (len(rows) + 2, " \n\t"), (len(rows) + 3, "one"),
             (len(rows) + 4, "One"), (len(rows) + 5, "one two"), (len(rows) + 6, "É a b c"), (len(rows) + 7, "é a b c")]
    df = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, set_id int")
    for size, percent, block in ((3, 90, 4), (3, 70, 1000), (5, 80, 1000)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_classes(df, size, percent, block).collect()}
        assert got == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert similarity_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_class_stays(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(2, a), (2, a), (1, a + " end"), (None, a), (None, b), (None, b), (3, c), (3, b + " end"), (4, ""), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in without_near_duplicates(spark, df, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a + " end"), (3, b + " end"), (3, c), (4, ""), (None, None)], key=str)
