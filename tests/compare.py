"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalize(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(digits)
            nonnull = s.dropna()
            if len(nonnull) and (nonnull == nonnull.round()).all() and nonnull.abs().max() < 2**53:
                s = s.astype("Int64")
        elif s.dtype == object:
            s = s.map(lambda v: tuple(np.round(np.asarray(v, dtype=float), digits))
                      if isinstance(v, (list, np.ndarray)) else v)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            s = s.astype("Int64") if not pd.api.types.is_bool_dtype(s) else s
        out[c] = s
    return out


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> tuple[bool, str]:
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g, w = _normalize(got, digits), _normalize(want, digits)
    cols = list(g.columns)
    key = lambda df: df.astype(str).sort_values(cols).reset_index(drop=True)
    gs, ws = key(g), key(w)
    diff = (gs != ws).any(axis=1)
    if diff.any():
        i = int(np.argmax(diff.values))
        return False, f"first differing row:\n{gs.iloc[i].to_dict()}\n{ws.iloc[i].to_dict()}"
    return True, ""


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6) -> None:
    got = df.toPandas()
    want = duckdb_result(sql, data_dir)
    ok, msg = frames_equal(got, want, digits)
    assert ok, msg
