"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "ledger_entries",
    "file_uploads",
    "processing_logs",
    "user_sessions",
    "rule_configs",
    "api_payloads",
    "csv_uploads",
    "inbox_files",
]


def data_dir(name: str) -> str:
    """A folder of the test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not hasattr(v, "item"):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x if getattr(x, "ndim", 0) > 0 or isinstance(x, (list, tuple, dict)) or not pd.isna(x) else None) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, ref: pd.DataFrame, rel_tol: float = 1e-9) -> None:
    """Same multiset of rows, floats compared with a relative tolerance."""
    cols = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    want = sorted(rows_of(ref, cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{c}: {a} != {b} in {g} vs {w}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), f"{c}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"
