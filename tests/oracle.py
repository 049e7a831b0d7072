"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns, places=9):
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in df.collect())


def rows_of_sql(con, sql, columns, places=9):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall())


def _close(missing: Counter, extra: Counter) -> bool:
    """Whether two lots of rows differ in the last digits of their floats only, as values halfway between two roundings do."""
    def split(row):
        return repr([v for v in row if not isinstance(v, float)]), [v for v in row if isinstance(v, float)]

    pairs = zip(*(sorted(map(split, rows.elements())) for rows in (missing, extra)))
    return all(a == b and len(x) == len(y) and all(math.isclose(v, w, rel_tol=1e-7, abs_tol=2e-9) for v, w in zip(x, y))
               for (a, x), (b, y) in pairs)


def assert_same(df, folder: str, sql: str, places: int = 9) -> None:
    columns = df.columns
    got = rows_of_spark(df, columns, places)
    want = rows_of_sql(duck(folder), sql, columns, places)
    missing = want - got
    extra = got - want
    if sum(missing.values()) == sum(extra.values()) and _close(missing, extra):
        return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
