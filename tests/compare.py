"""Row-multiset comparison of a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "daily_reports", "temperature_reports", "humidity_wind_reports", "station_registry", "subsystem_load",
    "state_load", "national_holidays", "fixed_holidays", "regional_holidays",
)


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date() if v.hour == 0 and v.minute == 0 else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT or (isinstance(v, type(pd.NA)) and v is pd.NA):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, max_report: int = 5) -> None:
    """Assert both sides hold the same rows (any order, floats within ``rel``)."""
    cols = spark_df.columns
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    exp = sorted(rows_of(expected, cols), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = []
    for g, e in zip(got, exp):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            bad.append((g, e))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
