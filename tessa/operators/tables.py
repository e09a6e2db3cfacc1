"""Relational building blocks: version selection, filters, reshaping and pivots.

All of them are declarative DataFrame plans, so Catalyst pushes filters and prunes columns
through them. Orderings are explicit Column expressions with their own NULL placement,
and every ``keep_first`` call must be given a total order when the result has to be
deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(items: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
               rank_col: str = "_rank") -> DataFrame:
    """One row per key: the first row by ``order``.

    Expressed as ``row_number() = 1`` so that Spark inserts a partial per-partition group
    limit before the shuffle; only one candidate per key and input partition is exchanged.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def exclude_names(df: DataFrame, col: str, patterns: Sequence[str], match: str = "literal") -> DataFrame:
    """Remove rows whose ``col`` equals (``literal``) or matches (``like``) any pattern.

    A NULL name is removed too, as the comparison is unknown for it.
    """
    c = F.col(col)
    if match == "literal":
        keep = ~c.isin(list(patterns))
    elif match == "like":
        keep = F.lit(True)
        for p in patterns:
            keep = keep & ~c.like(p)
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return df.filter(c.isNotNull() & keep)


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """SQL ``col NOT IN (subquery)``: one NULL in ``other`` removes every row.

    Spark plans this as a null-aware anti join; a plain ``left_anti`` keeps rows instead.
    """
    spark = df.sparkSession
    left, right = f"_ni_left_{id(df)}", f"_ni_right_{id(other)}"
    df.createOrReplaceTempView(left)
    other.select(F.col(other_col).alias("_v")).createOrReplaceTempView(right)
    return spark.sql(f"SELECT * FROM `{left}` WHERE `{col}` NOT IN (SELECT _v FROM `{right}`)")


def current_rows(df: DataFrame, flags: Sequence[str] = ("activeind", "dl_iscurrent")) -> DataFrame:
    """Keep active, current versions: every flag equal to 1."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & (F.col(f) == 1)
    return df.filter(cond)


def zero_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numeric zero becomes NULL in the numeric ``cols``; text columns are left alone."""
    out = df
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    for c in cols:
        if c in numeric:
            out = out.withColumn(c, F.nullif(F.col(c), F.lit(0)))
    return out


def zero_text_to_null(col: Column) -> Column:
    """A text that reads as a number equal to zero (``0``, ``0.0``, ``-0``) becomes NULL."""
    return F.when(col.try_cast("double") == 0, F.lit(None).cast("string")).otherwise(col)


def explode_ids(df: DataFrame, col: str, out: str, position: str | None = None) -> DataFrame:
    """One row per list element; an empty or NULL list keeps one row with NULL."""
    others = [c for c in df.columns if c != col]
    if position:
        return df.select(*others, F.posexplode_outer(col).alias(position, out))
    return df.select(*others, F.explode_outer(col).alias(out))


def recode(col: Column, mapping: dict[str, str | int], passthrough: bool = True) -> Column:
    """Map values through a literal map; unmapped values pass through or become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.try_element_at(F.create_map(*pairs), col)
    return F.coalesce(lookup, col) if passthrough else lookup


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become path-named columns; arrays stay as they are.

    A NULL struct yields NULL in each of its flattened columns.
    """
    def walk(dtype: T.DataType, path: list[str]) -> list[Column]:
        if isinstance(dtype, T.StructType):
            cols = []
            for f in dtype.fields:
                cols += walk(f.dataType, path + [f.name])
            return cols
        ref = F.col(".".join(f"`{p}`" for p in path))
        return [ref.alias(sep.join(path))]

    cols = []
    for f in df.schema.fields:
        cols += walk(f.dataType, [f.name])
    return df.select(cols)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional UNION (duplicates removed)."""
    return a.union(b).distinct()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def pivot_attributes(df: DataFrame, id_col: str, name_col: str, value_col: str,
                     names: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Attribute/value rows to one wide row per id.

    ``names`` lists the attribute names to become columns (so the pivot needs no extra
    pass to discover them); ``columns`` gives their output names in the same order. Rows
    with a NULL value are dropped first, so an id whose values are all NULL disappears.
    A cell is the smallest value text when the id carries several for one name.
    """
    columns = list(columns or names)
    rows = df.filter(F.col(value_col).isNotNull() & F.col(id_col).isNotNull())
    wide = rows.groupBy(id_col).pivot(name_col, list(names)).agg(F.min(value_col))
    return wide.select(F.col(id_col), *[F.col(f"`{n}`").alias(c) for n, c in zip(names, columns)])


def value_counts(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """Count and share of each non-NULL value of ``col``."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias(out)).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(out, "n", (F.col("n") / total).alias("share"))


def conform(df: DataFrame, casts: dict[str, str] | None = None, renames: dict[str, str] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """One projection that casts, renames and drops columns, keeping the column order."""
    casts, renames = casts or {}, renames or {}
    cols = []
    for c in df.columns:
        if c in drop:
            continue
        col = F.col(f"`{c}`")
        if c in casts:
            col = col.cast(casts[c])
        cols.append(col.alias(renames.get(c, c)))
    return df.select(cols)


def stamp(df: DataFrame, name: str, value, dtype: str | None = None) -> DataFrame:
    """Add a constant column, such as the load time or load date of a batch."""
    lit = F.lit(value.isoformat() if hasattr(value, "isoformat") else value)
    return df.withColumn(name, lit.cast(dtype) if dtype else lit)
