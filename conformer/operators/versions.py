"""Choosing current versions of effective-dated or sequenced rows, and one row per key.

Versions are picked with an aggregate and an equi-join rather than a window: the aggregate is
combined map-side, so a key holding a large share of the rows never lands whole in one task,
and the join back on (keys, version) spreads the key's rows over partitions by version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _live(flag: str) -> Column:
    # A NULL flag is neither live nor deleted.
    return F.col(flag) == F.lit(False)


def latest_effective(
    df: DataFrame, keys: Sequence[str], date_col: str, flag: str = "deleted"
) -> DataFrame:
    """Every row on the newest live date of each key, deleted rows on that date included.

    The newest date is taken over live rows only, so a deleted newest version exposes the one
    before, and a key with no live row vanishes.  Future dates count like any other.
    """
    keys = list(keys)
    newest = (
        df.where(_live(flag))
        .groupBy(*keys)
        .agg(F.max(date_col).alias(date_col))
    )
    return df.join(newest, on=keys + [date_col], how="inner").select(*df.columns)


def latest_sequence(
    df: DataFrame, keys: Sequence[str], seq_col: str, flag: str = "deleted"
) -> DataFrame:
    """Live rows at the highest live, non-NULL sequence number of each key; ties are kept."""
    keys = list(keys)
    live = df.where(_live(flag) & F.col(seq_col).isNotNull())
    top = live.groupBy(*keys).agg(F.max(seq_col).alias(seq_col))
    return live.join(top, on=keys + [seq_col], how="inner").select(*df.columns)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None
) -> DataFrame:
    """The row of each key whose ``order`` values are greatest, NULL ranking lowest.

    That is a descending sort with NULLs last, compared field by field.  The remaining columns
    break ties, so the pick is deterministic whatever the input order or partitioning.  It runs
    as one aggregate of ``max(struct(...))``, which is combined before the shuffle.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in columns],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
