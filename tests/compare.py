"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["partitioned_messages", "vehicle_messages", "feed_snapshots", "timetable_files", "stored_positions", "consumer_offsets"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__.startswith("bool"):
        return bool(v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple, np.ndarray))
                                              and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, ignore: tuple[str, ...] = ()) -> None:
    got = spark_df.toPandas()
    cols = [c for c in got.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in expected.columns if c not in ignore), (cols, list(expected.columns))
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\n got {x}\nwant {y}"
