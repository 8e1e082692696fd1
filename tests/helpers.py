"""Comparison helpers for the tests: Spark results against DuckDB statements."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["loan_book", "loan_updates", "loan_scores", "rate_card", "loss_ledger"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    def key(r):
        return tuple(
            (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
            for x in r
        )

    return sorted(out, key=key)


def assert_frames_match(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    """Assert the Spark result equals the DuckDB statement's result as a bag of rows."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y or (_dateish(x) == _dateish(y)), (a, b)


def _dateish(v):
    if isinstance(v, (pd.Timestamp,)):
        return v.date() if v == v.normalize() else v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else v
    return v
