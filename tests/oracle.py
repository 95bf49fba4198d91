"""Compare a Spark result with a DuckDB statement over the same delivered tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = ["beverage_sales_drop", "channel_lookup_drop", "brand_members", "source_registry", "landing_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", round(v, 6) if not math.isnan(v) else "nan")
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, _dt.date):
        return ("d", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    return ("s", v)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={len(spark_rows)} duckdb={len(duck_rows)}\nonly spark: {only_a}\nonly duckdb: {only_b}"
