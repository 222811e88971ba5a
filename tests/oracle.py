"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("requests", "func_catalog", "predictions", "train_epochs", "lstm_weights")


def duck_result(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, int):
        return v
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
    except Exception:
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 4):+.4f}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (1, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(pdf, columns):
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, tables_dir: str, sql: str, tol: float = 1e-6, key=None):
    """Assert the Spark result equals the SQL result as a multiset of rows (doubles to ``tol``)."""
    got = spark_df.toPandas()
    want = duck_result(tables_dir, sql)
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}")
    cols = list(got.columns)
    a = sorted(rows_of(got, cols), key=_sort_key)
    b = sorted(rows_of(want, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"
