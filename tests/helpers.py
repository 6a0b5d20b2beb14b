"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = [
    "readings",
    "sensor_messages",
    "landed_lines",
    "landed_files",
    "fertility_labels",
    "model_predictions",
]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c])
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _same(a, b, tol: float) -> bool:
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return list(a) == list(b)
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or (pd.isna(b))
    if pd.isna(a) if not isinstance(a, (list, tuple)) else False:
        return pd.isna(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, tol: float = 1e-9):
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    order = keys or list(got.columns)
    got = got.sort_values(order, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(order, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            assert _same(a, b, tol), f"column {c} row {i}: {a!r} != {b!r}\n{got.iloc[i].to_dict()}\n{exp.iloc[i].to_dict()}"
