"""Helpers to compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb


def duckdb_rows(data_dir: str, sql: str, tables=("order_messages", "user_docs", "restaurant_docs", "staged_orders", "events")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.00001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, cols):
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows), key=repr)


def spark_rows(df, cols):
    return [tuple(row[c] for c in cols) for row in df.select(*cols).collect()]


def diff(spark_df, data_dir: str, sql: str):
    """(missing_in_spark, extra_in_spark) as sorted lists of normalized rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_rows(spark_df, cols)
    e = normalized(expected, cols)
    g = normalized(got, cols)
    from collections import Counter

    ce, cg = Counter(e), Counter(g)
    return sorted((ce - cg).elements(), key=repr), sorted((cg - ce).elements(), key=repr)
