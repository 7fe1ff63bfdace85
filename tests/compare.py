"""Comparing DataFrames with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("listing_lines", "listing_files", "report_lines", "report_catalog")


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def run_sql(con, sql: str) -> tuple[list[str], list]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def diff(expected: list, actual: list, limit: int = 5) -> str:
    from collections import Counter

    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"missing {missing} extra {extra}"
