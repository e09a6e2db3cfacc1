import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from tessa.operators import text as T
from tessa.plans import genres

SQL_JOBS = ["synopsis_labels", "genre_capped_sample", "genre_min_size_classes", "genre_class_counts",
            "corpus_profile", "title_year_histogram"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(genres, name)(spark, sf001), getattr(genres, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_odd_rows_against_sql(spark, odd, name):
    assert_matches(getattr(genres, name)(spark, odd), getattr(genres, name.upper() + "_SQL"), odd)


@pytest.fixture(scope="module")
def small_corpus(spark, sf0001):
    return genres.build_corpus(spark, sf0001)


def test_tf_idf_example(spark):
    tf = spark.createDataFrame([(1, "a", 3, 2)], "film_id long, term string, tf long, df long")
    assert T.tf_idf(tf, 4).first().weight == 3.0


def test_tokenize_splits_on_accents_and_digits(spark):
    df = spark.createDataFrame([("Café au lait 42nd street",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(T.tokenize(F.col("t"))).collect()]
    assert got == [["caf", "au", "lait", "nd", "street"], [], []]


def brute_similar(vectors, k=5, digits=12):
    norms = {d: math.sqrt(sum(w * w for w in v.values())) for d, v in vectors.items()}
    out = {}
    for q, vq in vectors.items():
        cands = []
        for c, vc in vectors.items():
            if c == q or not (vq.keys() & vc.keys()):
                continue
            dot = sum(vq[t] * vc[t] for t in vq.keys() & vc.keys())
            cands.append((-round(dot / (norms[q] * norms[c]), digits), c))
        out[q] = [c for _, c in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("block_docs", [1000, 37])
def test_similar_documents_equals_brute_force(spark, small_corpus, block_docs):
    vectors = defaultdict(dict)
    for r in small_corpus.tfidf.collect():
        vectors[r.film_id][r.term] = r.weight
    expected = brute_similar(vectors)
    got = defaultdict(list)
    for r in T.similar_documents(small_corpus.tfidf, "film_id", 5, block_docs).orderBy("film_id", "rank").collect():
        got[r.film_id].append(r.neighbour_id)
    assert {q: v for q, v in expected.items() if v} == dict(got)


def test_vectors_are_sent_to_few_blocks():
    assert [T.block_count(n, 2000) for n in (0, 2000, 10_000, 60_000, 600_000)] == [1, 1, 5, 8, 19]


def test_similar_documents_in_tiles(spark, small_corpus):
    """Blocks of several tiles, where later tiles only add what beats the best so far."""
    whole, tiles = (sorted(map(tuple, T.similar_documents(small_corpus.tfidf, "film_id", 5, n).collect())) for n in (100_000, 11))
    assert [r[:2] + r[3:] for r in whole] == [r[:2] + r[3:] for r in tiles]
    assert [r[2] for r in whole] == pytest.approx([r[2] for r in tiles], abs=1e-11)


def test_similar_documents_hand_case(spark):
    # doc 4 shares nothing; docs 1-3 share "x"; doc 3 also shares "y" with doc 1
    rows = [(1, "x", 1.0), (1, "y", 1.0), (2, "x", 1.0), (3, "x", 1.0), (3, "y", 1.0), (4, "z", 2.0)]
    w = spark.createDataFrame(rows, "film_id long, term string, weight double")
    got = [(r.film_id, r.rank, r.neighbour_id) for r in
           T.similar_documents(w, "film_id", 5, 2).orderBy("film_id", "rank").collect()]
    assert got == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]


def test_rocchio_eval_beats_majority(spark, sf001, tmp_path):
    rep = {r.row: r for r in genres.genre_rocchio_eval(spark, sf001, out=str(tmp_path / "protos")).collect()}
    split = genres.stratified_split(spark, sf001).filter("is_test")
    per_class = {str(r.label): r.n for r in split.groupBy("label").agg(F.count("*").alias("n")).collect()}
    for row, n in per_class.items():
        assert rep[row].support == n
    assert rep["accuracy"].precision > max(per_class.values()) / sum(per_class.values())
    assert spark.read.parquet(str(tmp_path / "protos")).count() > 0


def test_query_weights_round_trip(spark, small_corpus):
    c = small_corpus
    queries = c.docs.select(F.col("film_id").alias("query_id"), F.col("description").alias("text"))
    got = {(r.film_id, r.term): r.weight for r in genres.query_weights(c, queries).collect()}
    want = {(r.film_id, r.term): r.weight for r in c.tfidf.collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_recommendations_come_from_training_part(spark, sf0001):
    rec = genres.synopsis_recommendations(spark, sf0001)
    split = genres.stratified_split(spark, sf0001)
    test_ids = {r.film_id for r in split.filter("is_test").collect()}
    train_ids = {r.film_id for r in split.filter("not is_test").collect()}
    rows = rec.collect()
    assert {r.query_id for r in rows} == test_ids
    assert all(r.neighbour_id in train_ids for r in rows if r.neighbour_id is not None)
    assert all(r.rank is None or 1 <= r.rank <= 5 for r in rows)
