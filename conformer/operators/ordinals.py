"""Exact positions of rows within their groups, without sending a group to one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` puts every row of a key into one
task, so a key holding a third of the data serialises a third of the work.  Here the rows are
range-partitioned on the full sort order instead, which splits a large group over as many
partitions as its size needs.  Inside a partition rows are sorted and numbered consecutively;
a small table of (partition, group) counts gives each partition's offset within its groups.

The numbered rows are written to the shared work folder and both uses read them from there, so
the result does not depend on whether Spark would compute the exchange once or twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.sources.scratch import stored


def _order_col(o: Column | str) -> Column:
    return F.col(o) if isinstance(o, str) else o


def ordinal_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group in ``order``.

    ``keys`` must not be NULL.  Rows equal in every column are numbered in arbitrary order
    among themselves, which yields the same output rows either way.  ``order`` entries may be
    columns with their own direction and NULL placement; all other columns are appended
    ascending as tie-breakers.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [_order_col(o) for o in order]
    named = {o for o in order if isinstance(o, str)}
    ties = [F.col(c) for c in df.columns if c not in keys and c not in named]
    sort_cols = [*[F.col(k) for k in keys], *order_cols, *ties]

    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    # Read twice below, so it is written once: a second range exchange could draw other boundaries.
    numbered = stored(
        ranged.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "numbered",
    )
    firsts = numbered.groupBy("_part", *keys).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = firsts.select("_part", *keys, "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    joined = numbered.join(offsets, ["_part", *keys], "inner")
    position = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return joined.select(*df.columns, position.cast("bigint").alias(name))
