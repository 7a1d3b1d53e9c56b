"""Shared test helpers: run reference SQL on DuckDB and compare with Spark."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from healthspark.sources.tables import RAW_TABLES


def data_root(sf: str) -> str:
    """Folder of one scale factor, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _sort_key(r):
    def one(x):
        if isinstance(x, datetime.datetime):
            return (1, x.isoformat()[:10] if x.time() == datetime.time(0) else x.isoformat())
        if isinstance(x, datetime.date):
            return (1, x.isoformat())
        if isinstance(x, bool):
            return (0, str(int(x)))
        if isinstance(x, (int, float)):
            return (0, f"{float(x):+030.6f}")
        return (x is None, str(x))

    return tuple(one(x) for x in r)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    rows.sort(key=_sort_key)
    return cols, rows


def assert_matches_sql(df, root: str, sql: str) -> int:
    """Assert the Spark result equals the DuckDB result as a bag of rows."""
    cols, got = spark_rows(df)
    want = rows_of(duck_frame(root, sql), cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _eq(g, w), f"{g} != {w}"
    return len(got)


def _eq(a, b) -> bool:
    if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime) and all(
        isinstance(x, datetime.date) for x in (a, b)
    ):
        a = a.date() if isinstance(a, datetime.datetime) else a
        b = b.date() if isinstance(b, datetime.datetime) else b
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_eq(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b
