"""Every stage of the corpus pipeline on odd rows made up for the tests, and the whole run."""

import pytest

import corpus_pipeline
from tests.conftest import data_root

#: Extra columns named like those that the operators make.
SCHEMA = "score string, doc_id long, text string, n_chars int, predicted int, secrets string, row_number long, others string, `a b` string"


def table(spark, rows):
    return spark.createDataFrame([("s", i, t, None if t is None else len(t), 7, "kept", 8, "o", "x") for i, t in rows], SCHEMA)


def kept(df):
    assert df.schema.simpleString() == table(df.sparkSession, [(1, "a")]).schema.simpleString()
    rows = df.collect()
    assert all((r.score, r.predicted, r.secrets, r.row_number, r.others, r["a b"]) == ("s", 7, "kept", 8, "o", "x") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


@pytest.fixture(scope="module")
def folder():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def item(spark, folder):
    """The longest benchmark text."""
    return spark.read.parquet(f"{folder}/benchmark.parquet").selectExpr("max_by(text, length(text))").first()[0]


def test_toxic_documents_go(spark, folder):
    labelled = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    toxic = [(k, r.text) for k, r in enumerate(labelled.filter("toxic = 1").select("text").collect())]
    clean = [(None, None), (None, ""), (5, "A walk in the park."), (5, "A walk in the park.")]
    left = kept(corpus_pipeline.without_toxic(spark, table(spark, toxic + clean), folder))
    assert [r for r in left if r in clean] == sorted(clean, key=str) and len(left) - len(clean) < 0.5 * len(toxic)  # some labels are wrong


def test_contaminated_rows_go_whatever_their_ids_are(spark, folder, item):
    clean = [(1, "quiet words " * 50), (None, None), (None, "other words"), (3, "")]
    bad = [(1, item), (None, f"Before it. {item.upper()}"), (1, item)]
    assert kept(corpus_pipeline.without_benchmarks(spark, table(spark, clean + bad), folder)) == sorted(clean, key=str)


def test_secrets_are_replaced_and_no_row_goes(spark, folder):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    rows = [(1, f'the password = "{secret}" here'), (1, None), (None, "plain text"), (None, "plain text")]
    df = corpus_pipeline.without_secrets(spark, table(spark, rows), folder)
    assert kept(df) == sorted([(1, 'the password = "[secret]" here'), *rows[1:]], key=str)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in df.collect())


def test_near_duplicates_and_packing_take_odd_rows(spark, folder):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(2, text), (None, text), (1, f"{text} end"), (None, None)]
    assert kept(corpus_pipeline.without_near_duplicates(spark, table(spark, rows), folder)) == [(1, f"{text} end"), (None, None)]
    assert corpus_pipeline.packed(spark, table(spark, rows), folder).count() == 4


def test_the_run_applies_all_stages(spark, folder):
    placed = corpus_pipeline.run(spark, folder)
    fills = placed.groupBy("sequence_id").sum("length").collect()
    n_docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < placed.select("doc_id").distinct().count() < n_docs and all(0 < r[1] <= 2048 for r in fills)
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
