"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else ""))
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9):
    """Rows of ``spark_df`` equal those of ``sql`` (as a multiset unless
    ``ordered``), doubles compared with a small tolerance."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    cols = [d[0] for d in res.description]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b, c in zip(g, w, cols):
            assert _close(a, b, rel), (c, g, w)
    return got
