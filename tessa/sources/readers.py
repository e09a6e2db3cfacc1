"""Scans with declared schemas.

Every table read goes through ``read_table`` so that column types are fixed by the
library, not inferred from whichever file happens to be first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessa.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str = ":::",
                   trim: tuple[str, ...] = ()) -> DataFrame:
    """Headerless text with a multi-character separator, every field as a string.

    Quotes carry no meaning in such files, so quoting is switched off. Columns in ``trim``
    lose surrounding white space; cast the others with ``try_cast`` afterwards.
    """
    fields = T.StructType([T.StructField(name, T.StringType()) for name in names])
    df = (spark.read.schema(fields).option("sep", sep).option("quote", "").option("header", "false")
          .option("mode", "PERMISSIVE").csv(path))
    return df.select([F.trim(F.col(c)).alias(c) if c in trim else F.col(c) for c in df.columns])


def read_edges(spark: SparkSession, path: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Whitespace-separated node pairs, one per line; blank lines and ``#`` comments are skipped."""
    lines = spark.read.text(path)
    parts = F.split(F.trim(F.col("value")), r"\s+")
    return (lines.filter(~F.trim(F.col("value")).startswith("#") & (F.trim(F.col("value")) != ""))
            .select(F.get(parts, 0).alias(src), F.get(parts, 1).alias(dst))
            .filter(F.col(dst).isNotNull()))


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               partition_column: str | None = None, bounds: tuple | None = None,
               partitions: int | None = None) -> DataFrame:
    """Push ``query`` to a database over JDBC and load its result.

    With ``partition_column``, ``bounds`` (low, high) and ``partitions`` the result is
    read by that many parallel range queries; the query is then wrapped as a subquery,
    since JDBC range partitioning needs a table expression. Credentials and driver class
    go in ``properties``.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        lo, hi = bounds
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", str(lo)).option("upperBound", str(hi))
                  .option("numPartitions", str(partitions or 1)))
    else:
        reader = reader.option("query", query)
    return reader.load()
