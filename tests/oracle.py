"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "stations",
    "fetch_log",
    "archive_files",
    "observations",
    "staged_readings",
    "stored_readings",
    "stored_summary",
)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows as a multiset (or in order). Returns the row count."""
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    got = rows_of(df)
    if ordered:
        assert got == expected
    else:
        ce, cg = Counter(expected), Counter(got)
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        assert not missing and not extra, f"missing={missing}\nextra={extra}"
    return len(got)
