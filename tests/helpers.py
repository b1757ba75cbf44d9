"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["speeches", "speech_sample", "stopwords", "topic_terms"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_query(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and df[c].map(lambda v: isinstance(v, datetime.date)).any():
            df[c] = pd.to_datetime(df[c])
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df


def _missing(v) -> bool:
    if isinstance(v, (list, tuple, dict)) or hasattr(v, "__len__") and not isinstance(v, str):
        return False
    return v is None or bool(pd.isna(v))


def _cell_equal(a, b, rel: float, abs_tol: float) -> bool:
    a_missing = _missing(a)
    b_missing = _missing(b)
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    if isinstance(a, pd.Timestamp):
        a = a.to_pydatetime()
    if isinstance(b, pd.Timestamp):
        b = b.to_pydatetime()
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    """Equal as bags of rows, floats compared with a tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    got, want = _normalise(got), _normalise(want)
    exact = [c for c in got.columns if not pd.api.types.is_float_dtype(want[c]) and not pd.api.types.is_float_dtype(got[c])]
    def key(df):
        return df.assign(**{c: df[c].astype(str) for c in exact}).sort_values(exact or list(df.columns), kind="mergesort").index
    g = got.loc[key(got)].reset_index(drop=True)
    w = want.loc[key(want)].reset_index(drop=True)
    bad = []
    for i in range(len(g)):
        for c in g.columns:
            if not _cell_equal(g.at[i, c], w.at[i, c], rel, abs_tol):
                bad.append((i, c, g.at[i, c], w.at[i, c]))
                break
        if len(bad) > 5:
            break
    assert not bad, f"rows differ (row, column, got, want): {bad}"
