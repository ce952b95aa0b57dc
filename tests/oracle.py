"""Comparison of Spark results with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row



def duckdb_for(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {name.stem} AS SELECT * FROM read_parquet('{name}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of a value; structs and maps become sorted pairs."""
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((norm(k), norm(x)) for k, x in zip(v["key"], v["value"])))
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_row(r) -> tuple:
    return tuple(norm(x) for x in r)


def spark_rows(df: DataFrame) -> Counter:
    return Counter(norm_row(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(norm_row(r) for r in cur.fetchall())


def assert_same(df: DataFrame, con, sql: str, label: str = "") -> int:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"{label}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).elements())[:5]
        extra = list((got - expected).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(expected.values())} expected;"
            f" missing {missing}; unexpected {extra}"
        )
    return sum(got.values())


__all__ = ["duckdb_for", "assert_same", "spark_rows"]
