"""Daily panels: forward fill and densification without a calendar cross join.

``fill_daily`` turns sparse (key, day, values) rows into one row per key and day. Instead
of joining every key to a global calendar and filling with a window over the dense grid,
each observed row is stretched over the days until the key's next observation, so the
only window runs over the sparse rows and the output is produced by one ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Each column independently: its own value, else the last earlier non-NULL value."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out


def fill_daily(df: DataFrame, keys: Sequence[str], day: str, cols: Sequence[str],
               last_day: Column | None = None, fill_nulls: bool = True) -> DataFrame:
    """One row per key and day from the key's first complete day to ``last_day``.

    Values are forward filled per column, rows still incomplete are dropped, and each
    remaining row covers the days up to the key's next row. ``last_day`` defaults to the
    latest day over all keys (a scalar subquery, computed once). Rows known to be complete
    can skip the per-column fill with ``fill_nulls=False``.
    """
    filled = forward_fill(df, keys, day, cols) if fill_nulls else df
    filled = filled.dropna(subset=list(cols))
    if last_day is None:
        last_day = filled.agg(F.max(day)).scalar()
    w = Window.partitionBy(*keys).orderBy(day)
    span_end = F.coalesce(F.date_sub(F.lead(day).over(w), 1), last_day)
    spans = filled.withColumn("_end", span_end)
    return (spans.select(*keys, F.explode(F.sequence(F.col(day), F.col("_end"))).alias("_day"), *cols)
            .withColumnRenamed("_day", day))
