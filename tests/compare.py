"""Result comparison for Spark jobs against DuckDB statements of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pandas as pd

_TABLES = ["sensor_readings", "smoke_samples", "sensors", "threshold_rules", "filter_switches",
           "pressure_updates", "post_log", "customer_frames", "db_readings", "reading_updates"]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in _TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for i, name in enumerate(frame.columns):
        s = frame.iloc[:, i].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            s = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s.dtype):
            s = s.astype(object).map(_norm_value)
        elif pd.api.types.is_numeric_dtype(s.dtype):
            s = s.astype(float)
        else:
            sample = next((v for v in s if v is not None and not (isinstance(v, float) and np.isnan(v))), None)
            if isinstance(sample, decimal.Decimal):
                s = s.map(lambda v: None if v is None else float(v)).astype(float)
            elif isinstance(sample, dt.datetime):
                s = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
            elif isinstance(sample, dt.date):
                s = pd.to_datetime(s).astype("datetime64[us]")
            elif isinstance(sample, (int, float, np.integer, np.floating)) and not isinstance(sample, bool):
                s = pd.to_numeric(s).astype(float)
            else:
                s = s.map(_norm_value)
        out[f"c{i}"] = s
    return pd.DataFrame(out)


def _sort_frame(frame: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=frame.index)
    for c in frame.columns:
        s = frame[c]
        if pd.api.types.is_float_dtype(s.dtype):
            keys[c] = s.round(6).fillna(-1e308)
        elif pd.api.types.is_datetime64_any_dtype(s.dtype):
            keys[c] = s.fillna(pd.Timestamp.min)
        else:
            keys[c] = s.map(lambda v: "\x00" if v is None else (v if isinstance(v, str) else repr(v)))
    order = keys.sort_values(list(keys.columns), kind="mergesort").index
    return frame.loc[order].reset_index(drop=True)


def frame_of_spark(df) -> pd.DataFrame:
    return _normalize(df.toPandas())


def frame_of_duck(con, sql) -> pd.DataFrame:
    return _normalize(con.execute(sql).df())


def assert_same_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    assert actual.shape[1] == expected.shape[1], f"width {actual.shape[1]} != {expected.shape[1]}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = _sort_frame(actual), _sort_frame(expected)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x.dtype) or pd.api.types.is_float_dtype(y.dtype):
            ok = np.isclose(x.astype(float).to_numpy(), y.astype(float).to_numpy(),
                            rtol=rel, atol=abs_tol, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(x.dtype):
            ok = ((x == y) | (x.isna() & y.isna())).to_numpy()
        else:
            ok = np.array([p == q for p, q in zip(x, y)])
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(f"column {c} row {i}: {a.iloc[i].tolist()} != {e.iloc[i].tolist()}")
