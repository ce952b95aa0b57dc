"""URL filtering against dated lists, as they stood when each page was fetched.

List changes (a host added to or removed from a list at some time) become validity intervals.  Every
capture is then judged by the intervals that hold at its fetch time, for its host and all parent
domains.  Intervals are first gathered for each distinct host, so the captures take part in one join
on their host, whose hot hosts adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUTHORITY = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def host(url: Column) -> Column:
    """The lower-case host of an absolute URL without a final dot; NULL if there is none."""
    found = F.regexp_replace(F.lower(F.regexp_extract(url, AUTHORITY, 1)), r"\.$", "")
    return F.when(found != "", found)


def domains(name: Column) -> Column:
    """A host and its parent domains, the host first."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals (list_name, host, valid_from, valid_to) from changes (list_name, host, listed, changed_at).

    ``listed`` tells an entry added from one removed.  An interval ends when the next change of its host
    begins; it is open (NULL) after the last.  Of changes at one time a removal wins.  Changes with a
    NULL in any column are ignored, repeated ones count once.
    """
    known = changes.select("list_name", F.lower("host").alias("host"), "listed", "changed_at").dropna()
    single = known.groupBy("list_name", "host", "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list_name", "host").orderBy("changed_at")
    return (
        single.withColumn("valid_to", F.lead("changed_at").over(order))
        .filter("listed")
        .select("list_name", "host", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the lists that held its host when it was fetched.

    ``captures`` has page_id, url and fetched_at; the result has page_id, host, fetched_at, lists (names in
    order), listed_since (the earliest start among the entries that hold) and kept.  A capture without a
    host or a fetch time matches no entry and is kept.
    """
    pages = captures.select("page_id", host(F.col("url")).alias("host"), "fetched_at")
    hosts = pages.select("host").filter("host IS NOT NULL").distinct()
    names = hosts.select(F.col("host").alias("page_host"), F.explode(domains(F.col("host"))).alias("host"))
    entries = (
        names.join(validity(changes), "host")
        .groupBy(F.col("page_host").alias("host"))
        .agg(F.collect_set(F.struct("list_name", "valid_from", "valid_to")).alias("entries"))
    )
    holds = F.filter(
        "entries",
        lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_to"].isNull() | (F.col("fetched_at") < e["valid_to"])),
    )
    return (
        pages.join(entries, "host", "left")
        .withColumn("holding", holds)
        .select(
            "page_id",
            "host",
            "fetched_at",
            F.coalesce(F.array_sort(F.array_distinct("holding.list_name")), F.array().cast("array<string>")).alias("lists"),
            F.array_min("holding.valid_from").alias("listed_since"),
            F.coalesce(F.size("holding") <= 0, F.lit(True)).alias("kept"),
        )
    )
