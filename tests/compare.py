"""Compare a Spark result with the rows of a SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("account", "product_catalog", "inventory", "landing_lines")


def duckdb_rows(sql: str, folder: str, views: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, rows in (views or {}).items():
        con.register(name, rows)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def assert_same_rows(spark_df, sql: str, folder: str, views: dict | None = None) -> None:
    names, expected = duckdb_rows(sql, folder, views)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )
