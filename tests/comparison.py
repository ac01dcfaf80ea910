"""Folders of the test tables, and a DuckDB comparison of a query's result with its reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("bank_customers", "card_transactions", "score_log", "market_quotes", "segment_centroids")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return str(v.date()) if v == v.normalize() else str(v.to_pydatetime())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def spark_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def compare_with_sql(df, sql: str, folder: str, keys=None) -> None:
    """Assert that a Spark result and a DuckDB statement give the same rows."""
    want_df = duck(sql, folder)
    assert list(df.columns) == list(want_df.columns), (list(df.columns), list(want_df.columns))
    got = [{c: _norm(v) for c, v in r.items()} for r in spark_pandas(df).to_dict("records")]
    want = [{c: _norm(v) for c, v in r.items()} for r in want_df.to_dict("records")]
    assert len(got) == len(want), (len(got), len(want))
    keys = keys or list(df.columns)
    order = lambda r: tuple(str(r[k]) for k in keys)
    for a, b in zip(sorted(got, key=order), sorted(want, key=order)):
        for c in df.columns:
            assert _close(a[c], b[c]), (c, a, b)
