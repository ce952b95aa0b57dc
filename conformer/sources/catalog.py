"""Catalogs of named, parameterized Spark SQL queries.

A catalog entry is SQL text that names its input tables as ``{table}`` placeholders and its run
values as named markers (``:name``).  Tables are bound as DataFrames and run values as typed
literals by Spark itself, so a marker can occur several times, a literal that contains ``?`` or
``:`` text is left alone, and no value is ever pasted into the text.  Each query stays lazy, so
Catalyst plans it together with whatever consumes it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CatalogQuery:
    """One named dataset query and the order of its rows within a subject."""

    sql: str
    order: tuple[str, ...] = field(default_factory=tuple)


def bound_query(
    spark: SparkSession, sql: str, params: Mapping[str, Any], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run SQL with named markers bound to ``params`` and ``{name}`` placeholders to ``tables``."""
    return spark.sql(sql, args=dict(params), **dict(tables))


def query_catalog(
    spark: SparkSession,
    catalog: Mapping[str, CatalogQuery],
    params: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Every catalog query as a lazy DataFrame under its name."""
    return {name: bound_query(spark, q.sql, params, tables) for name, q in catalog.items()}
