"""Running maxima over rows in id order, without sending a key's rows to one task.

``max(v) OVER (PARTITION BY key ORDER BY id ROWS UNBOUNDED PRECEDING TO 1 PRECEDING)`` puts
every row of a key into one task.  Here the ids are cut into fixed-width blocks: within a
(key, block) group, which holds at most ``block`` rows because ids are unique, the window runs
as usual; the maxima of all earlier blocks of the key come from a small table of one row per
(key, block), prefixed by a window over blocks.  The rows are shuffled once, on (key, block),
and the block table joins on the same keys, so a key with a third of all rows is spread over
as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    value_col: str,
    name: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` among rows of the same keys with a smaller id.

    ``id_col`` must be a unique integer column; NULL values are ignored, and a row with no
    earlier value gets NULL.
    """
    keys = list(keys)
    blocked = df.withColumn("_block", F.floor(F.col(id_col) / F.lit(block)))
    group = [*keys, "_block"]
    within = F.max(value_col).over(
        Window.partitionBy(*group).orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = blocked.withColumn("_within", within)
    blocks = blocked.groupBy(*group).agg(F.max(value_col).alias("_block_max"))
    earlier = F.max("_block_max").over(
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = blocks.select(*group, earlier.alias("_earlier"))
    joined = rows.join(prefix, group, "inner")
    return joined.select(*df.columns, F.greatest("_earlier", "_within").alias(name))
