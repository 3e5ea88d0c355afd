"""Compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "rating_feed", "libsvm_lines", "labeled_lines",
          "point_lines", "edge_lines", "term_count_lines", "text_lines"]


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (False, f"{v:.5e}")
    if isinstance(v, tuple):
        return (False, tuple(_sort_key(x) for x in v))
    return (v is None, str(v))


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple(_sort_key(x) for x in t))


def close(a, b) -> bool:
    """Equal, with floats equal to a relative or absolute 1e-9."""
    if isinstance(a, float) and isinstance(b, (float, int)) and b is not True:
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and a is not True:
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, source_dir: str, sql: str) -> None:
    """Same columns (by name and order) and the same rows (any order)."""
    got = spark_df.toPandas()
    want = duck(source_dir, sql)
    assert list(got.columns) == list(want.columns), (got.columns, want.columns)
    g, w = rows(got, list(got.columns)), rows(want, list(want.columns))
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if not close(a, b)]
    assert not diff, diff[:5]
