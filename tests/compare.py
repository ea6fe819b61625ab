"""Helpers to compare a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("deliveries", "raw_outcomes", "carrier_rates", "zone_multipliers")


def tables_dir(sf: str) -> str:
    """Folder of scale ``sf`` under TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR", "")
    return os.path.join(root, sf)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return _normalise(con.execute(sql).df())


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return _normalise(pd.DataFrame([r.asDict() for r in rows], columns=df.columns))


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in pdf[list(columns)].itertuples(index=False)), key=_key)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    if ordered:
        a = [tuple(_cell(v) for v in r) for r in actual.itertuples(index=False)]
        e = [tuple(_cell(v) for v in r) for r in expected.itertuples(index=False)]
    else:
        a, e = rows_of(actual, cols), rows_of(expected, cols)
    for i, (ra, re) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (i, c, va, ve, ra, re)
            else:
                assert va == ve, (i, c, va, ve, ra, re)
