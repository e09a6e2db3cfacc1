"""Connected components of a link table, as joins that run on any number of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessa.session import materialize, release


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: the smallest node it can reach.

    Alternates the "large star" and "small star" steps of Kiveris et al. (2014): each step
    hangs a node's neighbours under the smallest one, until every node hangs under its root.
    Repeated links, reversed links and self-links change nothing; an empty table gives none.
    """
    current = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .filter("u != v").distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            roots = current.select(F.col("v").alias("node")).distinct().withColumn("root", F.col("node"))
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(roots)
        before = tuple(state)
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").filter("u != v").distinct())
        following = materialize(small)
        release(current)
        current = following
