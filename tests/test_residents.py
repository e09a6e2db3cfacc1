import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from tessa.plans import residents


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_label_codes_against_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches(residents.industry_label_codes(spark, root), residents.INDUSTRY_LABEL_CODES_SQL, root)


def test_lemmatize_hand_case(spark):
    df = spark.createDataFrame([(1, "Senior Managers"), (2, "manager of boxes"), (3, None), (4, "Box CHURCHES church"),
                                (5, "Salesmen")], "id long, t string")
    got = {r.id: r.lemmas for r in residents.lemmatize(df, "id", F.col("t")).collect()}
    assert got == {1: ["senior", "manager"], 2: ["manager", "of", "box"], 3: [], 4: ["box", "church", "church"],
                   5: ["salesmen"]}


def test_lemmatize_with_lexicon(spark):
    df = spark.createDataFrame([(1, "salesmen wolves")], "id long, t string")
    lex = spark.createDataFrame([("salesman",), ("wolf",)], "entry string")
    assert residents.lemmatize(df, "id", F.col("t"), lex).first().lemmas == ["salesman", "wolf"]


def test_override_last_row_wins(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.createDataFrame([(" Lead Nurse ", "Healthcare"), ("lead nurse", "Education"), ("clerk", "Government")],
                          "position string, industry string").coalesce(1).write.parquet(path)
    got = {r.title_key: r.industry for r in residents.override_lookup(spark.read.parquet(path)).collect()}
    assert got == {"lead nurse": "Education", "clerk": "Government"}


def test_classifier_scores_every_unlabelled_row(spark, sf001, tmp_path):
    out = str(tmp_path / "scored")
    scored = residents.industry_classifier(spark, sf001, out=out)
    jobs = spark.read.parquet(f"{sf001}/resident_job.parquet")
    live = jobs.filter(F.col("employerindustry").isNull())
    assert scored.count() == live.count() == scored.select("resident_id").distinct().count()
    labels = {r[0] for r in jobs.select("employerindustry").distinct().collect()} - {None}
    lookup = {r[0] for r in spark.read.parquet(f"{sf001}/title_override.parquet").select("industry").collect()}
    assert {r.industry for r in scored.collect()} <= labels | lookup
    q = spark.read.parquet(out + "_quality").first()
    assert q.accuracy > q.majority_share
    row = scored.join(live.select("resident_id", F.col("earliestmovein").alias("raw")), "resident_id")
    for r in row.collect():
        if r.raw and len(r.raw) == 19 and r.raw[4] == "-":
            assert r.earliestmovein == dt.datetime.strptime(r.raw, "%Y-%m-%d %H:%M:%S").date()
        else:
            assert r.earliestmovein is None
