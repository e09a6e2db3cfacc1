"""Statistics over long tables: running estimates, summaries, histograms and bootstrap."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: So many different values at most are looked up by a bootstrap instead of joined.
FEW_VALUES = 10_000


def running_convergence(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str,
                        chunk: Column, threshold: float = 0.001, min_rows: int = 102) -> DataFrame:
    """Running count, mean and standard error per group, flagged once converged.

    For the k-th row of a group in ``order``: ``n = k``, ``mean`` of the first k values,
    ``se`` = sample standard deviation / sqrt(k) (NULL for k = 1), and ``converged`` once
    some row j <= k with j >= ``min_rows`` had ``se < threshold * |mean|``.

    A plain running window puts a whole group in one task, and one group may hold a third
    of all rows. ``chunk`` splits each group into ordered pieces: it must be a function of
    the leading order column that never decreases along ``order`` (an hour of the extract
    time, say), so the rows of a chunk are contiguous. Each chunk is summed on its own,
    the chunk totals get a prefix sum over the (far fewer) chunks, and the offsets are
    joined back, so no task sees more than one chunk of a group.
    """
    by = list(by)
    x = F.col(value)
    base = df.withColumn("_chunk", chunk).withColumn("_x", x)
    local = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    base = base.select(
        *by, "_chunk", *order,
        F.count("*").over(local).alias("_ln"),
        F.sum("_x").over(local).alias("_ls"),
        F.sum(F.col("_x") * F.col("_x")).over(local).alias("_lq"),
        F.min("_x").over(local).alias("_lmin"),
        F.max("_x").over(local).alias("_lmax"),
    )
    chunks = (df.withColumn("_chunk", chunk).groupBy(*by, "_chunk")
              .agg(F.count("*").alias("_cn"), F.sum(x).alias("_cs"), F.sum(x * x).alias("_cq"),
                   F.min(x).alias("_cmin"), F.max(x).alias("_cmax")))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        *by, "_chunk",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_on"),
        F.sum("_cs").over(before).alias("_os"),
        F.sum("_cq").over(before).alias("_oq"),
        F.min("_cmin").over(before).alias("_omin"),
        F.max("_cmax").over(before).alias("_omax"),
    )
    joined = base.join(offsets, on=[*by, "_chunk"], how="inner")
    n = F.col("_on") + F.col("_ln")
    s = (F.coalesce(F.col("_os"), F.lit(0)) + F.col("_ls")).cast("double")
    q = (F.coalesce(F.col("_oq"), F.lit(0)) + F.col("_lq")).cast("double")
    lo = F.least(F.col("_omin"), F.col("_lmin"))
    hi = F.greatest(F.col("_omax"), F.col("_lmax"))
    mean = s / n
    raw_var = F.greatest((q - s * s / n) / (n - 1), F.lit(0.0))
    var = F.when(n < 2, F.lit(None)).when(lo == hi, F.lit(0.0)).otherwise(raw_var)
    stats = joined.select(*by, "_chunk", *order, n.alias("n"), mean.alias("mean"),
                          F.sqrt(var / n).alias("se"))
    cond = (F.col("n") >= min_rows) & F.coalesce(F.col("se") < threshold * F.abs(F.col("mean")), F.lit(False))
    stats = stats.withColumn("_hit", cond)
    hits = stats.groupBy(*by, "_chunk").agg(F.max("_hit").alias("_chit"))
    hit_before = hits.select(*by, "_chunk", F.coalesce(F.max("_chit").over(before), F.lit(False)).alias("_prev"))
    flagged = stats.join(hit_before, on=[*by, "_chunk"], how="inner")
    local_hit = F.max("_hit").over(local)
    return flagged.select(*by, "n", "mean", "se", (F.col("_prev") | local_hit).alias("converged"))


def summarize(df: DataFrame, col: str) -> DataFrame:
    """Count, min, max, mean and exact interpolated median of ``col`` as (stat, value) rows."""
    c = F.col(col).cast("double")
    one = df.agg(F.count(c).alias("count"), F.min(c).alias("min"), F.max(c).alias("max"),
                 F.avg(c).alias("mean"), F.median(c).alias("median"))
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("stat"), F.col(k).cast("double").alias("value"))
        for k in ("count", "min", "max", "mean", "median")])).alias("s")).select("s.*")


def equal_width_bins(df: DataFrame, col: str, bins: int, label: str = "bin") -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum, last bin closed.

    Every bin appears, empty ones with 0. When all values are equal they fall in bin 1.
    """
    c = F.col(col).cast("double")
    bounds = df.agg(F.min(c).alias("_lo"), F.max(c).alias("_hi"))
    lo, hi = bounds.select("_lo").scalar(), bounds.select("_hi").scalar()
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((c - lo) * bins / (hi - lo)).cast("int") + 1, F.lit(bins)))
    counts = df.filter(c.isNotNull()).groupBy(idx.alias(label)).agg(F.count("*").alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias(label))
    return grid.join(counts, label, "left").select(label, F.coalesce("n", F.lit(0)).alias("n"))


def dense_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Count per integer value from the minimum to the maximum, gaps as zero."""
    counts = df.groupBy(col).agg(F.count("*").alias(out))
    bounds = counts.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias(col))
    return grid.join(counts, col, "left").select(col, F.coalesce(out, F.lit(0)).cast("long").alias(out))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: name, type name, total rows and non-NULL rows, in one pass."""
    aggs = [F.count("*").alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}")
                                           for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                        F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return one.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def bootstrap_indexes(n_resamples: int, confidence: float) -> tuple[int, int]:
    """Zero-based order statistics of a percentile interval, truncated in floating point."""
    return int(n_resamples * (1 - confidence) / 2), int(n_resamples * (1 + confidence) / 2)


def bootstrap_interval(df: DataFrame, value: str, by: Sequence[str] = (), n_resamples: int = 100,
                       confidence: float = 0.68, seed: int = 0) -> DataFrame:
    """Percentile bootstrap of the mean per group: (lower, mean, upper).

    Each of the ``n_resamples`` resamples draws as many values as the group holds, with
    replacement, and the means are ranked. Nothing is collected per group: values get a
    dense index within their group (``dense_index``), every draw is hashed to an index,
    draws are counted per (resample, index) and joined back as multiplicities, so each
    resample mean is a weighted sum that Spark aggregates in parallel. Without groups, and with
    at most ``FEW_VALUES`` different values (degrees, say), the same draws need neither an index
    nor a join: an index is looked up in the values' cumulated counts.
    """
    if not by:
        counted = _few_values(df, value)
        if counted:
            means = _drawn_means(df.sparkSession, counted, n_resamples, seed)
            size, total = sum(n for _, n in counted), math.fsum(v * n for v, n in counted)
            return _interval_ends(means, ["_all"], n_resamples, confidence).select("lower", F.lit(total / size).alias("mean"), "upper")
    by = list(by) or ["_all"]
    data = df.select(*[c for c in by if c in df.columns], F.col(value).cast("double").alias("_v"))
    if "_all" in by:
        data = data.withColumn("_all", F.lit(0))
    indexed = dense_index(data, by, ["_v"], "_i")
    sizes = indexed.groupBy(*by).agg(F.count("*").alias("_size"), F.avg("_v").alias("mean"))
    slots = indexed.join(sizes.select(*by, "_size"), on=by)
    draws = (slots.withColumn("_r", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
             .withColumn("_t", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in by],
                                                 F.col("_r"), F.col("_i")), F.col("_size")))
             .groupBy(*by, "_r", F.col("_t").alias("_i")).agg(F.count("*").alias("_k")))
    means = (draws.join(indexed, on=[*by, "_i"])
             .groupBy(*by, "_r").agg((F.sum(F.col("_k") * F.col("_v")) / F.sum("_k")).alias("_m")))
    ends = _interval_ends(means, by, n_resamples, confidence)
    out = sizes.join(ends, on=by).select(*by, "lower", "mean", "upper")
    return out.drop("_all") if "_all" in by else out


def _interval_ends(means: DataFrame, by: Sequence[str], n_resamples: int, confidence: float) -> DataFrame:
    """``(*by, lower, upper)`` of the resample means ``(*by, _r, _m)``."""
    lo_i, hi_i = bootstrap_indexes(n_resamples, confidence)
    ranked = means.withColumn("_pos", F.row_number().over(
        Window.partitionBy(*by).orderBy("_m", "_r")) - 1)
    return ranked.groupBy(*by).agg(
        F.max(F.when(F.col("_pos") == lo_i, F.col("_m"))).alias("lower"),
        F.max(F.when(F.col("_pos") == hi_i, F.col("_m"))).alias("upper"))


def _few_values(df: DataFrame, value: str) -> list[tuple[float, int]]:
    """The different values in ascending order with their counts; empty if there are too many, or a NULL or NaN."""
    counts = df.groupBy(F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_n")).limit(FEW_VALUES + 1).collect()
    if len(counts) > FEW_VALUES or any(r["_v"] is None or math.isnan(r["_v"]) for r in counts):
        return []
    return sorted((r["_v"], r["_n"]) for r in counts)


def _drawn_means(spark: SparkSession, counted: list[tuple[float, int]], n_resamples: int, seed: int) -> DataFrame:
    """Mean of each resample ``(_all, _r, _m)``: as many hashed draws as there are values, summed where they are made."""
    values, ends = np.array([v for v, _ in counted]), np.cumsum([n for _, n in counted])
    size = int(ends[-1])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_resamples + 1)
        for batch in batches:
            drawn = values[np.searchsorted(ends, batch.column("_t").to_numpy(), side="right")]
            sums += np.bincount(batch.column("_r").to_numpy(), weights=drawn, minlength=n_resamples + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1, n_resamples + 1, dtype=np.int32)), pa.array(sums[1:])], ["_r", "_s"])

    draws = (spark.range(size).select("id", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))).alias("_r"))
             .select("_r", F.pmod(F.xxhash64(F.lit(seed), F.lit(0), "_r", "id"), F.lit(size).cast("long")).alias("_t")))
    return (draws.mapInArrow(add, "_r int, _s double").groupBy("_r").agg((F.sum("_s") / size).alias("_m"))
            .withColumn("_all", F.lit(0)))


def dense_index(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each group 0, 1, ... in ``order`` without a per-group window.

    The rows are sorted by a distributed range sort and written out, so the placement of
    each row is fixed. A row's index is the number of rows of its group in earlier
    partitions (prefix sums over a table of one row per group and partition) plus its
    position in its own partition. Rows equal in ``by`` and ``order`` are interchangeable.
    """
    from tessa.session import materialize

    by = list(by)
    placed = materialize(df.orderBy(*by, *order)
                         .withColumn("_di_pid", F.spark_partition_id())
                         .withColumn("_di_row", F.monotonically_increasing_id()))
    firsts = placed.groupBy(*by, "_di_pid").agg(F.count("*").alias("_di_cnt"), F.min("_di_row").alias("_di_first"))
    before = Window.partitionBy(*by).orderBy("_di_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(*by, "_di_pid", "_di_first",
                            F.coalesce(F.sum("_di_cnt").over(before), F.lit(0)).alias("_di_off"))
    return (placed.join(offsets, on=[*by, "_di_pid"])
            .withColumn(out, F.col("_di_off") + F.col("_di_row") - F.col("_di_first"))
            .drop("_di_pid", "_di_row", "_di_first", "_di_off"))


def grouped_quantiles(df: DataFrame, by: str, value: str, shares: dict[str, float], width: float) -> DataFrame:
    """Exact quantiles of ``value`` per ``by``, linearly interpolated, with the number of values ``n``.

    ``shares`` maps output columns to quantiles from 0 to 1. Values are counted first, and ranked within
    bands of ``width``, so a large group is spread over as many windows as it has bands. NULL values are
    left out; a group without others is absent.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(by, F.col(value).alias("_v")).agg(F.count("*").alias("_c"))
              .withColumn("_band", F.floor(F.col("_v") / width)))
    lower = Window.partitionBy(by).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (counts.groupBy(by, "_band").agg(F.sum("_c").alias("_size"))
             .select(by, "_band", F.coalesce(F.sum("_size").over(lower), F.lit(0)).alias("_below"),
                     F.sum("_size").over(Window.partitionBy(by)).alias("n")))
    upto = F.col("_below") + F.sum("_c").over(Window.partitionBy(by, "_band").orderBy("_v"))
    ranked = counts.join(bands, [by, "_band"]).withColumn("_end", upto)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_end") > place) & (F.col("_end") - F.col("_c") <= place), F.col("_v")))

    ends = ranked.groupBy(by, "n").agg(*(
        at(edge(share * (F.col("n") - 1))).alias(f"_{side}_{name}")
        for name, share in shares.items() for side, edge in (("low", F.floor), ("high", F.ceil))))
    return ends.select(by, "n", *(
        (F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}"))
         * (share * (F.col("n") - 1) - F.floor(share * (F.col("n") - 1)))).alias(name)
        for name, share in shares.items()))


def percentile_cut(n: int, share: float) -> int:
    """Number of test rows for a class of ``n``: ceil(share * n), none for a class of one."""
    return 0 if n <= 1 else math.ceil(share * n)
