"""Comparison of Spark results with DuckDB statements, as order-free row bags."""

from __future__ import annotations

import datetime
import json
import math
from collections import Counter


def norm(v, places: int = 4):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v + 1e-9, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), places)
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return norm(json.loads(v), places)
        except ValueError:
            return v
    return v


def spark_bag(df, places: int = 4) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c], places) for c in cols) for r in df.collect())


def sql_bag(con, sql: str, cols: list[str], places: int = 4) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i], places) for i in idx) for r in res.fetchall())


def assert_same(df, con, sql: str, places: int = 4) -> int:
    got = spark_bag(df, places)
    want = sql_bag(con, sql, df.columns, places)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    return sum(got.values())
