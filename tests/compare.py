"""Helpers for comparing a Spark result with its reference SQL run in DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

from receivables.sources.ledger import LEDGER_TABLES


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(ledger_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*LEDGER_TABLES, "reminder_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ledger_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
