"""Multiset comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("client_extract", "client_extract_next", "product_extract", "store_extract", "txn_feed")


def normalize(value):
    """A comparable, hashable form of one cell from either engine."""
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (np.integer, int)):
        return int(value)
    if isinstance(value, (np.floating, float)):
        return float(np.float32(value))
    return value


def duckdb_rows(sql: str, data_dir: str | Path) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(normalize(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, data_dir: str | Path) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_spark = list((s_rows - d_rows).items())[:5]
        only_duck = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s_rows.values())}, duckdb {sum(d_rows.values())}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
    return sum(s_rows.values())
