"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("access_log", "watchlist", "cik_lookup", "ui_requests", "events", "customer", "lineitem")


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(norm(tuple(r)) for r in rows)


def assert_same(spark_df, con, sql):
    got = bag(spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    assert got == want, f"rows only in SQL: {missing}; rows only in Spark: {extra}"
