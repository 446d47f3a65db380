"""Helpers comparing a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["feed_runs", "feed_requests", "feed_pages", "landing_observations",
          "entity_metadata", "indicator_metadata"]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, dt.timedelta):
        return round(v.total_seconds(), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6e}" if isinstance(x, float) else str(x)) for x in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if type(a) is int and type(b) is int:
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        a, b = float(a), float(b)
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def normalized(rows, columns=None):
    out = []
    for r in rows:
        values = [r[c] for c in columns] if columns is not None else list(r)
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=_sort_key)


def assert_same(spark_df, base_dir: str, sql: str, rel: float = 1e-9, key: list[str] | None = None):
    cols, duck = duckdb_rows(base_dir, sql)
    spark_cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    got = normalized(spark_df.collect())
    want = normalized(duck)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key is not None:
        idx = [spark_cols.index(k) for k in key]
        got_by = {tuple(r[i] for i in idx): r for r in got}
        want_by = {tuple(r[i] for i in idx): r for r in want}
        assert got_by.keys() == want_by.keys()
        bad = [k for k in want_by if not close(got_by[k], want_by[k], rel)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:1]}: {got_by[bad[0]]} vs {want_by[bad[0]]}"
        return
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
