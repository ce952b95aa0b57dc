"""Applying a change set to a target table as a new immutable snapshot.

Parquet tables cannot be updated in place, and a table must not be overwritten while it is being
read, so an update is a left join of the target with the changes followed by a write of the
result as a new version.  A marker column detects a match: ``coalesce(new, old)`` would be wrong
because NULL is a real update.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.operators.pivots import KEEP, SET

MATCHED = "_matched"


def tristate_patch(old: Column, op: Column, value: Column) -> Column:
    """set gives the new value, clear gives NULL, keep gives the old value; a NULL op gives NULL."""
    return F.when(op == F.lit(SET), value).when(op == F.lit(KEEP), old)


def keyed_update(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    carry: bool = False,
) -> DataFrame:
    """Overwrite columns of matched target rows; never insert or delete rows.

    ``changes`` must hold at most one row per key.  In ``assignments`` the expressions may use
    ``old(c)`` for the target's value and ``new(c)`` for the change's value; a column not
    assigned keeps its value.  Unmatched rows pass through unchanged, so the row count is kept.
    With ``carry`` the result also holds ``_old_<c>`` for every target column and ``_new_<c>``
    for every change column, for audits of the same pass.
    """
    keys = list(keys)
    tgt = target.alias("_old")
    chg = changes.select(
        *[F.col(k).alias(f"_new_{k}") for k in keys],
        *[F.col(c).alias(f"_new_{c}") for c in changes.columns if c not in keys],
        F.lit(True).alias(MATCHED),
    ).alias("_chg")
    cond = [F.col(f"_old.{k}") == F.col(f"_chg._new_{k}") for k in keys]
    joined = tgt.join(chg, cond, "left")
    matched = F.col(MATCHED).isNotNull()
    out = []
    for c in target.columns:
        if c in assignments and c not in keys:
            out.append(F.when(matched, assignments[c]).otherwise(F.col(f"_old.{c}")).alias(c))
        else:
            out.append(F.col(f"_old.{c}").alias(c))
    extra = []
    if carry:
        extra += [F.col(f"_old.{c}").alias(f"_old_{c}") for c in target.columns]
        extra += [F.col(f"_new_{c}") for c in changes.columns if c not in keys]
    return joined.select(*out, matched.alias(MATCHED), *extra)


def old(c: str) -> Column:
    """The target's current value of a column inside ``keyed_update`` assignments."""
    return F.col(f"_old.{c}")


def new(c: str) -> Column:
    """The change set's value of a column inside ``keyed_update`` assignments."""
    return F.col(f"_new_{c}")


def snapshot_diff(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str], as_text
) -> DataFrame:
    """(keys, column_name, old_value, new_value) for every value that differs between snapshots.

    One full outer join on the keys; a key present on one side only gives a row per column with
    NULL on the other side, marked ``column_name = '<row>'`` with 'absent' or 'present' values.
    NULL equals NULL.  ``as_text(column, dtype)`` renders values as text.
    """
    keys = list(keys)
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    joined = b.join(a, keys, "full_outer")
    in_b, in_a = F.col("_in_b").isNotNull(), F.col("_in_a").isNotNull()
    presence = F.when(
        in_b != in_a,
        F.struct(
            F.lit("<row>").alias("column_name"),
            F.when(in_b, F.lit("present")).otherwise(F.lit("absent")).alias("old_value"),
            F.when(in_a, F.lit("present")).otherwise(F.lit("absent")).alias("new_value"),
        ),
    )
    entries = [presence] + [
        F.when(
            in_b & in_a & ~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                as_text(F.col(f"_b_{c}"), before.schema[c].dataType).alias("old_value"),
                as_text(F.col(f"_a_{c}"), after.schema[c].dataType).alias("new_value"),
            ),
        )
        for c in columns
    ]
    changed = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return joined.select(*keys, F.inline(changed))


def missing_rows(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose keys no target row has: the insert half of a merge."""
    held = target.select(*keys).distinct()
    return rows.join(held, keys, "left_anti")
