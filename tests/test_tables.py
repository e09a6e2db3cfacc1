from pyspark.sql import functions as F

from tessa.operators.stats import dense_counts
from tessa.operators.tables import (explode_ids, flatten, keep_first, not_in, pivot_attributes, union_all,
                                    value_counts, zero_text_to_null)


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    clean = spark.createDataFrame([("a",)], "x string")
    with_null = spark.createDataFrame([("a",), (None,)], "x string")
    assert sorted(r.s for r in not_in(left, "s", clean, "x").collect()) == ["b"]
    assert not_in(left, "s", with_null, "x").count() == 0


def test_flatten_nested_struct(spark):
    df = spark.createDataFrame([(1, (1.5, ("x", "y"))), (2, None)],
                               "id int, address struct<lat double, inner struct<a string, b string>>")
    out = flatten(df)
    assert out.columns == ["id", "address_lat", "address_inner_a", "address_inner_b"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1.5, "x", "y"), (2, None, None, None)]


def test_union_all_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted(tuple(r) for r in union_all([a, b]).collect()) == [(1, "x"), (2, None)]


def test_pivot_drops_nulls_and_keeps_smallest(spark):
    rows = [(1, "A", "5"), (1, "A", "3"), (1, "B", None), (2, "B", None), (3, "B", "0")]
    df = spark.createDataFrame(rows, "id long, name string, value string")
    wide = pivot_attributes(df, "id", "name", "value", ["A", "B"], ["COL_A", "COL_B"])
    got = {r.id: (r.COL_A, r.COL_B) for r in wide.collect()}
    assert got == {1: ("3", None), 3: (None, "0")}
    zeros = wide.select("id", zero_text_to_null(F.col("COL_B")).alias("b"))
    assert {r.id: r.b for r in zeros.collect()} == {1: None, 3: None}


def test_value_counts_and_dense_counts(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "c string")
    got = {r.value: (r.n, r.share) for r in value_counts(df, "c").collect()}
    assert got == {"x": (2, 2 / 3), "y": (1, 1 / 3)}
    deg = spark.createDataFrame([(1,), (1,), (4,)], "degree int")
    assert [tuple(r) for r in dense_counts(deg, "degree").orderBy("degree").collect()] == [(1, 2), (2, 0), (3, 0), (4, 1)]


def test_explode_ids_and_keep_first(spark):
    df = spark.createDataFrame([(1, [7, 7, 8]), (2, []), (3, None)], "deal long, ids array<long>")
    got = sorted((r.deal, r.pos, r.pid) for r in explode_ids(df, "ids", "pid", position="pos").collect())
    assert got == [(1, 0, 7), (1, 1, 7), (1, 2, 8), (2, None, None), (3, None, None)]
    versions = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (2, None, "c")], "k int, v int, t string")
    top = keep_first(versions, ["k"], [F.col("v").desc_nulls_last(), F.col("t").asc()])
    assert sorted(tuple(r) for r in top.collect()) == [(1, 5, "a"), (2, None, "c")]
