"""Turning long key/value rows into one row per entity with one column per attribute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.functions.values import blank_to_null

SET, CLEAR, KEEP = "set", "clear", "keep"


@dataclass(frozen=True)
class AttributeSpec:
    """One pivoted attribute: rows whose type column equals ``attr_type``, read from ``value_col``."""

    name: str
    attr_type: str
    value_col: str


def conditional_pivot(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """One column per predicate: the greatest value among the group's rows matching it.

    ``columns`` maps an output name to (predicate, value).  Runs as one grouped aggregate.
    """
    aggs = [F.max(F.when(pred, value)).alias(name) for name, (pred, value) in columns.items()]
    return df.groupBy(*keys).agg(*aggs)


def tristate_pivot(
    df: DataFrame,
    key: str,
    specs: Sequence[AttributeSpec],
    type_col: str = "attr_type",
    flag: str = "deleted",
    modified_col: str | None = "modified_on",
) -> DataFrame:
    """Per key, a set/clear/keep op and a value for each attribute of ``specs``.

    Over the key's rows of one attribute type: no rows gives keep; a deleted row gives clear;
    else a live row whose trimmed value is NULL or empty gives clear; otherwise set, with the
    greatest trimmed value of the live rows.  Rows with a NULL flag decide nothing.  The op is an
    explicit column, so no stored value can be mistaken for a marker.  One grouped aggregate.
    """
    aggs: list[Column] = []
    for spec in specs:
        of_type = F.col(type_col) == F.lit(spec.attr_type)
        live = of_type & (F.col(flag) == F.lit(False))
        deleted = of_type & (F.col(flag) == F.lit(True))
        value = blank_to_null(spec.value_col)
        aggs += [
            F.max(of_type & F.col(flag).isNotNull()).alias(f"_{spec.name}_any"),
            F.max(deleted).alias(f"_{spec.name}_del"),
            F.max(live & value.isNull()).alias(f"_{spec.name}_blank"),
            F.max(F.when(live, value)).alias(f"_{spec.name}_max"),
        ]
    if modified_col:
        aggs.append(F.max(modified_col).alias("latest_modified_on"))
    grouped = df.groupBy(key).agg(*aggs)

    out = [F.col(key)]
    for spec in specs:
        any_row = F.coalesce(F.col(f"_{spec.name}_any"), F.lit(False))
        cleared = F.coalesce(F.col(f"_{spec.name}_del"), F.lit(False)) | F.coalesce(
            F.col(f"_{spec.name}_blank"), F.lit(False)
        )
        op = F.when(~any_row, F.lit(KEEP)).when(cleared, F.lit(CLEAR)).otherwise(F.lit(SET))
        out += [
            op.alias(f"{spec.name}_op"),
            F.when(op == F.lit(SET), F.col(f"_{spec.name}_max")).alias(f"{spec.name}_value"),
        ]
    if modified_col:
        out.append(F.col("latest_modified_on"))
    return grouped.select(*out)


def attribute_versions(
    df: DataFrame, key: str, specs: Sequence[AttributeSpec], date_col: str, type_col: str = "attr_type", flag: str = "deleted"
) -> DataFrame:
    """(key, type, date, value) of every date on which an attribute type has a live row.

    The value follows ``tristate_pivot`` over all rows of that key, type and date; NULL if cleared.
    """
    live = F.col(flag) == F.lit(False)
    value = F.coalesce(*[F.when(F.col(type_col) == F.lit(s.attr_type), blank_to_null(s.value_col)) for s in specs])
    days = df.where(F.col(type_col).isin([s.attr_type for s in specs])).groupBy(key, type_col, date_col).agg(
        F.max(live).alias("_live"),
        F.max((F.col(flag) == F.lit(True)) | (live & value.isNull())).alias("_cleared"),
        F.max(F.when(live, value)).alias("_value"),
    )
    kept = F.when(~F.coalesce("_cleared", F.lit(False)), F.col("_value"))
    return days.where("_live").select(key, type_col, date_col, kept.alias("value"))


def latest_tristate_pivot(
    df: DataFrame,
    key: str,
    specs: Sequence[AttributeSpec],
    date_col: str,
    type_col: str = "attr_type",
    flag: str = "deleted",
    modified_col: str | None = "modified_on",
) -> DataFrame:
    """``tristate_pivot`` over the rows on each type's newest live date, without a join back.

    The first aggregate reduces the rows to one per (key, type, date) with the facts the pivot
    needs; the second picks, per key and type, the newest date holding a live row and reads
    those facts.  Both are combined map-side, so neither the full table nor a key's rows are
    ever shuffled whole, however many versions one key has.
    """
    types = [s.attr_type for s in specs]
    rows = df.where(F.col(type_col).isin(types))
    live = F.col(flag) == F.lit(False)
    value = F.coalesce(
        *[F.when(F.col(type_col) == F.lit(s.attr_type), blank_to_null(s.value_col)) for s in specs]
    )
    blank = F.coalesce(
        *[F.when(F.col(type_col) == F.lit(s.attr_type), blank_to_null(s.value_col).isNull()) for s in specs]
    )
    day_aggs = [
        F.max(live).alias("_live"),
        F.max(F.col(flag) == F.lit(True)).alias("_del"),
        F.max(live & blank).alias("_blank"),
        F.max(F.when(live, value)).alias("_value"),
    ]
    if modified_col:
        day_aggs.append(F.max(modified_col).alias("_mod"))
    days = rows.groupBy(key, type_col, date_col).agg(*day_aggs)

    fields = [F.col(date_col), F.col("_del"), F.col("_blank"), F.col("_value")]
    if modified_col:
        fields.append(F.col("_mod"))
    aggs = [
        F.max(
            F.when((F.col(type_col) == F.lit(s.attr_type)) & F.col("_live"), F.struct(*fields))
        ).alias(f"_{s.name}")
        for s in specs
    ]
    grouped = days.groupBy(key).agg(*aggs)

    out = [F.col(key)]
    for s in specs:
        best = F.col(f"_{s.name}")
        cleared = F.coalesce(best["_del"], F.lit(False)) | F.coalesce(best["_blank"], F.lit(False))
        op = F.when(best.isNull(), F.lit(KEEP)).when(cleared, F.lit(CLEAR)).otherwise(F.lit(SET))
        out += [op.alias(f"{s.name}_op"), F.when(op == F.lit(SET), best["_value"]).alias(f"{s.name}_value")]
    if modified_col:
        out.append(F.greatest(*[F.col(f"_{s.name}._mod") for s in specs]).alias("latest_modified_on"))
    any_latest = reduce(lambda a, b: a | b, [F.col(f"_{s.name}").isNotNull() for s in specs])
    return grouped.where(any_latest).select(*out)
