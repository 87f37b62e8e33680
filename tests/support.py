"""Comparison of Spark results with DuckDB formulations over the same feed folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ("src_transactions", "src_customers", "src_accounts", "src_cards", "src_terminals",
         "src_blocklist", "events")


def normalise(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((normalise(tuple(r)) for r in res.fetchall()), key=_key)


def spark_rows(df):
    return df.columns, sorted((normalise(tuple(r)) for r in df.collect()), key=_key)


def assert_same(df, source_dir: str, sql: str):
    cols, rows = spark_rows(df)
    ref_cols, ref = duck_rows(source_dir, sql)
    assert cols == ref_cols
    assert len(rows) == len(ref)
    assert rows == ref


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
