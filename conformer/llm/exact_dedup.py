"""Exact deduplication by content hash, with the bytes of equal hashes compared.

Small rows (id and 128-bit hash) find the hashes that occur more than once.  Texts with such a hash
are stored as a work table and grouped by hash and text, which compares their bytes, so two different
texts with one hash end up in different groups.  Both groupings combine within each task before
the shuffle, and a group of any size crosses it as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.llm.text import free_name
from conformer.sources.scratch import stored


def _hashed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.select(docs["doc_id"].alias("doc_id"), text.alias("text")).withColumn(
        "content_hash", F.unhex(F.md5("text"))
    )


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Every row's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep`` says whether the smallest or the largest doc_id of a group stays.  A NULL text equals
    an empty one.  A NULL doc_id stays only in a group without other ids.  Rows that repeat the
    kept id and text are copies of one row and are all marked kept; ``drop_copies`` leaves one.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = _hashed(docs)
    repeated = rows.groupBy("content_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("content_hash")
    digests = rows.select("content_hash", "doc_id", F.sha2("text", 256).alias("text_sha256"))
    single = digests.join(repeated, "content_hash", "left_anti").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    copies = stored(rows.join(repeated, "content_hash", "left_semi"), "copies")
    groups = copies.groupBy("content_hash", "text").agg(
        pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    members = copies.join(groups, ["content_hash", "text"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    return single.unionByName(members)


def text_digest(docs: DataFrame) -> Column:
    """The text's hash as in ``exact_groups``; with the doc_id it names a row even if ids are NULL or repeat."""
    return F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256)


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged."""
    return drop_rows(docs, exact_groups(docs, keep).filter(~F.col("kept")).select("doc_id", "text_sha256"))


def drop_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the ``rows`` (doc_id and text digest), and with one row left where both repeat."""
    digest, listed, text = (free_name(docs, n) for n in ("text_digest", "listed_id", "listed_text"))
    hashed = docs.withColumn(digest, text_digest(docs))
    same = F.col("doc_id").eqNullSafe(F.col(listed)) & (F.col(digest) == F.col(text))
    left = hashed.join(stored(rows.toDF(listed, text).distinct(), "dropped"), same, "left_anti")
    counts = hashed.groupBy(F.col("doc_id").alias(listed), F.col(digest).alias(text)).agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(counts.filter("n > 1").select(listed, text), "repeated")
    if repeated.isEmpty():
        return left.drop(digest)
    once = left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", digest])
    return left.join(repeated, same, "left_anti").unionByName(once).drop(digest)
