"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["property_asset", "unit_snapshot", "lease", "leasing_entity", "entity_relation",
          "lease_rate", "deal_record", "deal_field", "film_synopsis", "resident_job",
          "title_override", "friend_edge", "property_source", "property_mapping", "rent_roll", "entity_name"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]

    def key(r):
        return tuple((x is None, str(type(x)), (round(x, digits) if isinstance(x, float) else x)
                      if x is not None else 0) for x in r)
    return sorted(out, key=key)


def assert_matches(df, sql: str, root: str, digits: int = 6) -> int:
    """Rows of ``df`` equal the rows of ``sql`` as multisets, floats rounded; returns the count."""
    cols, expected = duck_rows(sql, root)
    got = [tuple(r) for r in df.collect()]
    assert len(df.columns) == len(cols), (df.columns, cols)
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)), \
            f"first difference: spark={x} duckdb={y}"
    return len(a)


def _close(u, v) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
    return u == v
