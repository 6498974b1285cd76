"""Comparing a Spark result with DuckDB's rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("exclusion_rows", "snapshot_files", "authority_lines", "orders")


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float | decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff_rows(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e = Counter(tuple(_norm(x) for x in r) for r in expected)
    a = Counter(tuple(_norm(x) for x in r) for r in actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"{sum(e.values())} expected, {sum(a.values())} got; missing {missing}; unexpected {extra}"


def edits(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> None:
    ecols, erows = duck_rows(tables_dir, sql)
    acols, arows = spark_rows(df)
    assert acols == ecols, f"columns {acols} != {ecols}"
    problem = diff_rows(erows, arows)
    assert not problem, problem
