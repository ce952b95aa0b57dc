"""Repeatable splits and bounded samples of documents, for models trained here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``, from its id alone; a NULL id has no fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out(docs: DataFrame, folds: int, fold_held: int) -> Column:
    """Whether a document is kept from training; rows with a NULL id are not held out."""
    return F.coalesce(fold(docs["doc_id"], folds) == fold_held, F.lit(False))


def sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows whose doc_id has the smallest hash: the same ones at every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, train: Column, size: int) -> dict[int, list[bytes]]:
    """Up to ``size`` training texts of label 0 and of label 1, in a fixed order."""
    texts = {}
    for value in (0, 1):
        marked = labels.filter(F.col(label) == value).select("doc_id").distinct()
        ids = sample_rows(docs.select(docs["doc_id"]).filter(train).join(marked, "doc_id", "left_semi"), size)
        chosen = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ids, "doc_id", "left_semi")
        texts[value] = [bytes(r["text"] or b"") for r in sorted(chosen.collect(), key=lambda r: (r["doc_id"], r["text"] or b""))]
    return texts


def sample_texts(docs: DataFrame, size: int, most_bytes: int = 16_000_000) -> list[bytes]:
    """Whole texts of about ``size`` documents, of ``most_bytes`` at most: the same ones at every run.

    Documents are chosen by a hash of their ids, below a limit that follows from how many there are,
    so tasks send the driver little more than what is taken.  Rows without an id are left out.
    """
    named = docs.filter("doc_id IS NOT NULL").withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)))
    share = min(1.0, 1.2 * size / max(1, named.count()))
    drawn = named.filter(F.col("draw") < int(share * (1 << 40)))
    sizes = drawn.groupBy("draw", "doc_id").agg(F.sum(F.octet_length("text")).alias("size")).orderBy("draw", "doc_id").limit(size)
    ids, taken = [], 0
    for r in sizes.collect():
        taken += r["size"]
        if taken > most_bytes:
            break
        ids.append(r["doc_id"])
    return [bytes(r["text"]) for r in drawn.filter(F.col("doc_id").isin(ids)).orderBy("draw", "doc_id", "text").collect()]
