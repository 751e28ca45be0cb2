"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from importlib import resources

import duckdb


def sql_text(module: str, name: str) -> str:
    return resources.files(module).joinpath(f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    return a == b


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    got_sorted = sorted(got_rows, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert _close(a, b), (g, e)
