"""Shared test helpers: multiset comparison with DuckDB and small frames."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("transactions", "messages", "watchlist", "alert_thresholds")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return "∅"
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return f"{v:.9g}"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    return str(v)


def rows_of(df) -> list[tuple]:
    """Spark DataFrame -> sorted normalized tuples."""
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(data_dir).execute(sql)
    cols = [d[0] for d in res.description]
    rows = sorted(tuple(norm(x) for x in r) for r in res.fetchall())
    return cols, rows


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, expected = rows_of_sql(data_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
