"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "application_train",
    "application_test",
    "bureau_credits",
    "bureau_balance",
    "prev_applications",
    "installments_payments",
    "model_scores",
    "landing_files",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _cell_key(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, (bool, int, float)):
        return (1, float(f"{float(v):.10g}"), "")
    return (2, 0.0, str(v))


def _key(row):
    return tuple(_cell_key(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    cols_s, rows_s = rows_of_spark(spark_df)
    cols_d, rows_d = rows_of_duck(con, sql)
    assert cols_s == cols_d, f"columns differ:\n{cols_s}\n{cols_d}"
    assert len(rows_s) == len(rows_d), f"row counts differ: {len(rows_s)} vs {len(rows_d)}"
    rows_s.sort(key=_key)
    rows_d.sort(key=_key)
    for a, b in zip(rows_s, rows_d):
        for name, x, y in zip(cols_s, a, b):
            assert _close(x, y, rel), f"{name}: {x!r} != {y!r}\nspark {a}\nduck  {b}"
