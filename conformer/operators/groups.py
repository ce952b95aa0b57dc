"""Groups of rows that are connected through shared keys, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.sources.scratch import stored


def linked_groups(pairs: DataFrame, member: str, key: str) -> DataFrame:
    """(``member``, group_id) for each member that shares a key with another one, directly or through others.

    ``pairs`` has one row or more per member and key.  The group's id is its smallest member.  Every round
    passes the smallest id known to each key on to the key's members, and then each member takes over what
    the member it points to has found, so that long chains shorten quickly.  Members of one key are never
    paired with each other: both steps are grouped minima, combined before their shuffle, and joins to them.
    """
    pairs = pairs.select(F.col(member).alias("m"), F.col(key).alias("k")).where("m IS NOT NULL AND k IS NOT NULL")
    shared = pairs.groupBy("k").agg(F.min("m").alias("lo"), F.max("m").alias("hi")).where("lo < hi").select("k")
    links = stored(pairs.join(shared, "k", "left_semi").distinct(), "links")
    groups = stored(links.select("m", F.col("m").alias("g")).distinct(), "groups")
    moved = not groups.isEmpty()
    while moved:
        by_key = links.join(groups, "m").groupBy("k").agg(F.min("g").alias("g"))
        nearer = stored(links.join(by_key, "k").groupBy("m").agg(F.min("g").alias("g")), "groups")
        ahead = nearer.select(F.col("m").alias("g"), F.col("g").alias("further"))
        latest = stored(nearer.join(ahead, "g").select("m", F.col("further").alias("g")), "groups")
        moved = not latest.join(groups, ["m", "g"], "left_anti").isEmpty()
        groups = latest
    return groups.select(F.col("m").alias(member), F.col("g").alias("group_id"))
