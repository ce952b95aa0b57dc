"""Connected components of large graphs, as rounds of Spark joins and aggregates.

Every round alternates two steps over directed edges (a node and a smaller neighbour).  The large
step links each node's greater neighbours to the node's smallest neighbour, the small step does so
for the smaller ones.  Both keep the components as they are and shorten paths, so after a number of
rounds that grows with the logarithm of the longest path every node points to its component's
smallest node.  Each step is one grouped minimum, combined before its shuffle, and one join back, which
adaptive execution can split where a node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.sources.scratch import stored


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a")
    return (
        moved.filter("b > m")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that has an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type.  Direction, repeats and loops do not matter.
    An empty table gives an empty result.
    """
    first, second = edges.columns
    ordered = edges.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).filter("a > b").distinct()
    state, before = stored(ordered, "edges"), None
    while True:
        # Equal sums of both columns, row by row hashes included, mean that nothing moved.
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        state = stored(_small_step(_large_step(state)), "edges")
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
