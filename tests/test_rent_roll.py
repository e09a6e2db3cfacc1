import os

import pytest

import oracle
from tessa.operators.stats import grouped_quantiles


def test_quantiles_lie_between_neighbours(spark):
    rows = [("a", 10.0), ("a", 40.0), ("a", 20.0), ("a", 30.0), ("b", 5.0), ("b", 5.0), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    for width in (7.0, 1000.0):
        got = sorted(tuple(r) for r in grouped_quantiles(df, "k", "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, width).collect())
        assert got == [("a", 4, 17.5, 25.0, 32.5), ("b", 2, 5.0, 5.0, 5.0)]
