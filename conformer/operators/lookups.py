"""Lookups against registries, crosswalks and definition tables.

Join strategy is left to Spark: small lookup sides are broadcast by the planner when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans
a shuffled join as a broadcast once the real size of a filtered side is known.  No side whose
size grows with the data is forced into a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key_lookup(
    df: DataFrame,
    registry: DataFrame,
    natural_key: str,
    systems: Sequence[int],
    registry_id: str = "party_id",
    registry_key: str = "party_key",
    registry_system: str = "source_system",
) -> DataFrame:
    """Pair rows with their registry keys in the allowed systems; ids with no key are dropped.

    A natural id registered in two allowed systems gives two rows.
    """
    reg = registry.where(F.col(registry_system).isin(list(systems))).select(
        F.col(registry_id).alias("_natural_id"),
        F.col(registry_key).alias(registry_key),
        F.col(registry_system).alias(registry_system),
    )
    joined = df.join(reg, df[natural_key] == reg["_natural_id"], "inner")
    return joined.drop("_natural_id")


def existence_join(df: DataFrame, parents: DataFrame, left_on: Column | str, right_on: str) -> DataFrame:
    """Rows of ``df`` whose key exists in ``parents``; adds no column and never multiplies rows."""
    p = parents.select(F.col(right_on).alias("_parent_key"))
    cond = (F.col(left_on) if isinstance(left_on, str) else left_on) == p["_parent_key"]
    return df.join(p, cond, "left_semi")


def scalar_lookup(lookup: DataFrame, value: Column) -> Column:
    """A one-value uncorrelated subquery: NULL when no row matches, an error for two rows."""
    return lookup.select(value).scalar()


def code_lookup(
    xref: DataFrame,
    domain: str,
    source_code: str,
    value: str = "target_code",
    system: str | None = None,
) -> Column:
    """Scalar subquery for the one crosswalk value of a name in a domain."""
    cond = (F.col("domain") == F.lit(domain)) & (F.col("source_code") == F.lit(source_code))
    if system is not None:
        cond = cond & (F.col("source_system_name") == F.lit(system))
    return scalar_lookup(xref.where(cond), F.col(value))
