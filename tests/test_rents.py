import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tessa.operators.timeseries import fill_daily


def test_fill_daily_hand_case(spark):
    rows = [("A", dt.date(2024, 1, 1), 100), ("A", dt.date(2024, 1, 1), 110),
            ("A", dt.date(2024, 1, 3), 120), ("B", dt.date(2024, 1, 4), 90)]
    df = spark.createDataFrame(rows, "k string, d date, v int")
    best = df.groupBy("k", "d").agg(F.max("v").alias("v"))
    got = sorted((r.k, r.d.day, r.v) for r in fill_daily(best, ["k"], "d", ["v"]).collect())
    assert got == [("A", 1, 110), ("A", 2, 110), ("A", 3, 120), ("A", 4, 120), ("B", 4, 90)]


def test_conform_and_stamp(spark):
    import datetime as _dt
    from tessa.operators.tables import conform, stamp
    df = spark.createDataFrame([("1", "x", 3)], "a string, b string, c int")
    out = stamp(conform(df, casts={"a": "int"}, renames={"b": "name"}, drop=["c"]), "load_date",
                _dt.date(2025, 1, 1), "date")
    assert out.columns == ["a", "name", "load_date"]
    assert tuple(out.first()) == (1, "x", _dt.date(2025, 1, 1))
