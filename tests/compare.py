"""Run reference SQL in DuckDB over a source folder and compare with Spark."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from daybook.schemas import ALL_TABLES

SOURCE_VIEWS = [name for name, spec in ALL_TABLES.items() if spec.layer in ("ds", "logs")]


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def duckdb_rows(source_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb_connection(source_dir)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
