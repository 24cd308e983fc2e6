"""Comparison of a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-6):
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=lambda r: repr(r))
    act = sorted([tuple(_norm(v) for v in r) for r in got], key=lambda r: repr(r))
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    assert len(act) > 0, "oracle returned no rows"
    for a, e in zip(act, exp):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
