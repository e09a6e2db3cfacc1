from pyspark.sql import functions as F

from tessa.operators import stats
from tessa.operators.stats import bootstrap_indexes, equal_width_bins, summarize
from tessa.plans.genres import title_year


def test_bootstrap_order_statistics_truncate():
    assert bootstrap_indexes(100, 0.68) == (15, 84)


def test_bootstrap_of_few_values_needs_no_index(spark, monkeypatch):
    df = spark.range(500).select((F.col("id") % 7).alias("v"))
    monkeypatch.setattr(stats, "FEW_VALUES", 6)
    joined = stats.bootstrap_interval(df, "v", seed=3).collect()
    monkeypatch.setattr(stats, "FEW_VALUES", 7)
    monkeypatch.setattr(stats, "dense_index", None)
    assert stats.bootstrap_interval(df, "v", seed=3).collect() == joined


def test_summary_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (10,), (20,)], "x int")
    got = {r.stat: r.value for r in summarize(df, "x").collect()}
    assert got == {"count": 4.0, "min": 1.0, "max": 20.0, "mean": 8.25, "median": 6.0}


def test_bins_close_the_last_and_collapse_when_constant(spark):
    df = spark.createDataFrame([(0,), (5,), (10,)], "x int")
    assert [tuple(r) for r in equal_width_bins(df, "x", 2).orderBy("bin").collect()] == [(1, 1), (2, 2)]
    same = spark.createDataFrame([(3,), (3,)], "x int")
    assert [tuple(r) for r in equal_width_bins(same, "x", 3).orderBy("bin").collect()] == [(1, 2), (2, 0), (3, 0)]


def test_title_year_reads_untrimmed_titles(spark):
    titles = ["Wilwil (1969) ", '"Show" (2001) {Ep}', "No Year", "Wide (1,999) ", "Short"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(title_year(F.col("t"))).collect()] == [1969, 0, 0, 999, 0]


def test_bin_edges_fall_in_the_upper_bin(spark):
    from tessa.operators.stats import equal_width_bins
    df = spark.createDataFrame([(0,), (23,), (46,)], "v int")
    counts = {r.bin: r.n for r in equal_width_bins(df, "v", 30).collect()}
    assert {b for b, n in counts.items() if n} == {1, 16, 30}
