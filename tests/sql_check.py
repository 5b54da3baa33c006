"""Compares a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("arbol", "arbol_correccion", "especie", "distrito", "barrio", "parque")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalize(v):
    """A comparable form of a value: numbers by decimal value, times as UTC instants."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return ("t", v.astimezone(datetime.timezone.utc).isoformat())
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def assert_same_rows(df, source_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(source_dir, sql)
    assert list(df.columns) == columns
    got = as_bag(tuple(r) for r in df.collect())
    want = as_bag(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
