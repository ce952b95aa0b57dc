"""Near-duplicate detection by MinHash signatures over sets of word shingles.

Two texts are linked when the shingles they share are at least a given part of all their shingles
together.  A text's signature holds the minima of its shingles under many universal hash functions;
two signatures agree at each place with that same likelihood.  Bands of places become bucket keys,
so linked texts meet in some bucket, signatures are compared there, and every link is confirmed on
the full sets.

Texts with equal sets count as one.  Buckets may still hold very many sets, so not every pair in
them is listed.  First every set is compared with the smallest one of each of its buckets, which
joins most of a group.  Sets of one bucket that remain in different components are then compared in
blocks spread over tasks, and only links leave a block.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.llm.components import components
from conformer.llm.text import map_texts
from conformer.sources.scratch import stored

#: Places of a signature: 40 bands of 6, so a pair at 80 % meets nowhere once in 200,000 times.
BANDS, WIDTH = 40, 6
PLACES = BANDS * WIDTH
#: Of each minimum four bits are kept for comparing signatures, 16 minima in a number.
PACKED = PLACES // 16
#: Sets of one bucket that a task compares with as many others, and the shingles they may hold.
BLOCK, VOLUME = 1024, 4_000_000


def shingle_hashes(text: bytes, words: int = 4) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles, in lower case (A-Z only).

    A text of fewer words is one shingle; a text without words has none.
    """
    from xxhash import xxh64_intdigest

    split = text.lower().split()
    if not split:
        return np.empty(0, "<u8")
    joined = b" ".join(split)
    ends = list(accumulate(map(len, split), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[: max(0, len(split) - words)])]
    return np.unique(np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends[min(len(split), words) - 1 :]))), "<u8"))


def signer():
    """A function from shingle hashes to the minima under every hash function."""
    rng = np.random.default_rng(11)
    factor = rng.integers(0, 1 << 31, (PLACES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    offset = rng.integers(0, 1 << 32, (PLACES, 1), np.uint32)

    def minima(hashes: np.ndarray) -> np.ndarray:
        least = np.full(PLACES, 0xFFFFFFFF, np.uint32)
        upper = (hashes >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(upper), 1024):
            np.minimum(least, (factor * upper[at : at + 1024] + offset).min(1), out=least)
        return least

    return minima


def _keys_and_bits(minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys, one for each band, and the lowest four bits of every minimum, packed."""
    wide = minima.astype(np.uint64)
    odd = np.random.default_rng(12).integers(0, 1 << 63, (BANDS, WIDTH), np.uint64) * np.uint64(2) + np.uint64(1)
    keys = (wide.reshape(BANDS, WIDTH) * odd).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    bits = (wide.reshape(PACKED, 16) & np.uint64(15)) << np.arange(0, 64, 4, dtype=np.uint64)
    return keys.view(np.int64), np.bitwise_or.reduce(bits, 1).view(np.int64)


def signatures(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set, bucket keys and packed minima of every document."""

    def make():
        from xxhash import xxh3_128_digest

        minima = signer()

        def sign(text: bytes):
            hashes = shingle_hashes(text, words)
            if not len(hashes):
                return 0, None, None, None
            return len(hashes), xxh3_128_digest(hashes.tobytes()), *_keys_and_bits(minima(hashes))

        return lambda texts: list(zip(*map(sign, texts))) or [()] * 4

    fields = {"n_shingles": "bigint", "shingle_set": "binary", "keys": "array<bigint>", "minima": "array<bigint>"}
    return map_texts(docs, fields, make)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def make():
        from xxhash import xxh3_128_digest

        def both(text: bytes):
            hashes = shingle_hashes(text, words)
            return xxh3_128_digest(hashes.tobytes()), hashes.view(np.int64)

        return lambda texts: list(zip(*map(both, texts))) or [()] * 2

    return map_texts(docs, {"shingle_set": "binary", "shingles": "array<bigint>"}, make)


def _unlike(a: str, b: str) -> Column:
    """In how many bits two packed signatures differ."""
    return sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(PACKED)), F.lit(0))


def _most_unlike(percent: int) -> int:
    """Differing bits that a pair at ``percent`` exceeds less than once in 100,000 times.

    Minima that differ, a share that follows from the similarity, differ in two of their four bits on average.
    """
    same = percent / 100
    spread = PLACES * (1 - same) * (1 + 4 * same)
    return int(2 * PLACES * (1 - same) + 4.5 * spread**0.5)


def _linked(a: str, b: str, percent: int) -> Column:
    """Whether two rows are alike by signature and, only then looked at, by their full sets."""
    shared = F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles"))
    all_of_both = F.size(f"{a}.shingles") + F.size(f"{b}.shingles")
    return (_unlike(f"{a}.minima", f"{b}.minima") <= _most_unlike(percent)) & ((100 + percent) * shared >= percent * all_of_both)


def _star_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (one, other) between sets and the smallest set of each of their buckets."""
    stars = buckets.filter("shingle_set != hub").select("shingle_set", "hub").distinct()
    a = stars.join(sets, "shingle_set").alias("a")
    return a.join(sets.alias("b"), (F.col("a.hub") == F.col("b.shingle_set")) & _linked("a", "b", percent)).select(
        F.col("a.shingle_set").alias("one"), F.col("b.shingle_set").alias("other")
    )


def _other_links(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (one, other) between sets of one bucket that are in different components.

    Of a bucket's members only those outside the component of its smallest set are compared, each
    with all members.  Large buckets are dealt out in blocks, every block meeting every other once.
    """
    marked = buckets.join(groups.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").withColumn(
        "component", F.coalesce("component", "shingle_set")
    )
    mixed = (
        marked.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("shingle_set", "component"))["component"].alias("home"))
        .filter("low != high")
        .select("key", "home")
    )
    side = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("volume") / VOLUME)).cast("int")
    members = marked.join(mixed, "key").join(sets, "shingle_set").withColumns(
        {"block": F.pmod(F.xxhash64("shingle_set"), side).cast("int"), "others": F.sequence(F.lit(0), side - 1)}
    )
    a = members.filter("component != home").select("*", F.explode("others").alias("column")).withColumnRenamed("block", "row").alias("a")
    b = members.select("*", F.explode("others").alias("row")).withColumnRenamed("block", "column").alias("b")
    met = F.expr(
        "a.key = b.key AND a.row = b.row AND a.column = b.column AND a.component != b.component"
        " AND b.shingle_set != b.hub AND (b.component = b.home OR a.shingle_set < b.shingle_set)"
    )
    # Sizes are estimated without the rows that explode() adds, so a broadcast is ruled out here.
    return a.join(b.hint("merge"), met & _linked("a", "b", percent)).select(
        F.col("a.shingle_set").alias("one"), F.col("b.shingle_set").alias("other")
    )


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """Every document's shingle count and group: doc_id, n_shingles, component_id, kept.

    Texts whose shingle sets share at least ``percent`` (80 to 100) of all their shingles are linked;
    ``component_id`` is the smallest doc_id that links lead to, and that document is the one kept.
    Documents without words, NULL texts included, have no shingles and stay on their own.  Rows with a
    NULL doc_id belong to groups but name one only if all its ids are NULL, and are not kept unless so.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be 80 to 100: less similar texts can miss each other in all buckets")
    signed = stored(signatures(docs, words), "signatures")
    sets = stored(
        signed.filter("n_shingles > 0").groupBy("shingle_set").agg(F.min("doc_id").alias("least_id"), F.first("keys").alias("keys"), F.first("minima").alias("minima"), F.first("n_shingles").alias("n_shingles")),
        "sets",
    )
    entries = sets.select("shingle_set", "n_shingles", F.explode("keys").alias("key"))
    members = F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("volume"), F.min("shingle_set").alias("hub")
    full = entries.groupBy("key").agg(*members).filter("size > 1")
    buckets = stored(entries.drop("n_shingles").join(full, "key"), "buckets")

    met = sets.join(buckets.select("shingle_set").distinct(), "shingle_set", "left_semi").select("shingle_set", "least_id", "minima")
    texts = docs.select("doc_id", "text").join(met.select(F.col("least_id").alias("id")), F.expr("doc_id <=> id"), "left_semi")
    shingles = _shingle_sets(texts, words).groupBy("shingle_set").agg(F.first("shingles").alias("shingles"))
    compared = stored(met.join(shingles, "shingle_set").select("shingle_set", "minima", "shingles"), "compared")

    groups = components(_star_links(buckets, compared, percent))
    more = stored(_other_links(buckets, groups, compared, percent), "links")
    if not more.isEmpty():
        groups = components(groups.select("node", "component").union(more))

    least = sets.join(groups, sets["shingle_set"] == groups["node"]).groupBy("component").agg(F.min("least_id").alias("group_id"))
    named = sets.join(groups.join(least, "component"), F.expr("shingle_set = node"), "left").select(
        "shingle_set", F.coalesce("group_id", "least_id").alias("group_id")
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "shingle_set")
        .join(named, "shingle_set", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"), F.expr("doc_id <=> CASE WHEN n_shingles > 0 THEN group_id ELSE doc_id END").alias("kept"))
    )
