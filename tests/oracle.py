"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _naive_utc(t: pd.Timestamp) -> pd.Timestamp:
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def _same(a, b, tol: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, pd.Timestamp) and isinstance(b, pd.Timestamp):
        return _naive_utc(a) == _naive_utc(b)
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float, np.integer, np.floating)) and isinstance(b, (int, float, np.integer, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> None:
    """Same columns, same row count and equal values per key (floats within ``tol``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"rows: spark {len(got)} vs reference {len(expected)}"
    g = got.sort_values(keys, kind="stable").reset_index(drop=True)
    e = expected.sort_values(keys, kind="stable").reset_index(drop=True)
    bad = []
    for col in g.columns:
        for i, (x, y) in enumerate(zip(g[col].tolist(), e[col].tolist())):
            if not _same(x, y, tol):
                bad.append((col, {k: g.at[i, k] for k in keys}, x, y))
                if len(bad) > 10:
                    break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
