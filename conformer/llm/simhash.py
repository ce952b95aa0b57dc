"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

Every text becomes a 64-bit fingerprint; two texts are linked when their fingerprints differ in at
most ``max_distance`` bits.  Two such fingerprints differ in at most half as many bits in one of their
32-bit halves.  So every distinct fingerprint is entered in an index under both halves and under
the values one bit away from them; fingerprints that meet there are compared in full.

Groups of near copies can put very many distinct fingerprints under one half.  Where more than
``crowd`` share a half, comparing them with one another would grow with the square of their number.
Those are linked through points instead: two fingerprints differ in at most four bits exactly when
some 64-bit value differs from each in at most two.  At most 2081 fingerprints surround a point, so
these groups are bounded, and one link from each member to the smallest keeps them connected.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conformer.llm.components import components
from conformer.llm.text import map_texts
from conformer.sources.scratch import stored

SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, in lower case (A-Z only).

    A text of fewer words is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[: max(0, len(words) - shingle)])]
    hashes = [xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts, ends[min(len(words), shingle) - 1 :])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = np.array(hashes[at : at + 65536], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every document."""
    return map_texts(docs, {"fingerprint": "bigint"}, lambda: lambda texts: ([fingerprint(t, shingle) for t in texts],))


def _halves(prints: DataFrame) -> DataFrame:
    """Every row once for each half of its fingerprint; one more bit tells upper from lower halves."""
    lower = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    upper = F.shiftrightunsigned("fingerprint", 32).bitwiseOR(F.lit(1 << 32))
    return prints.select("*", F.explode(F.array(lower, upper)).alias("half"))


def _crowded(prints: DataFrame, crowd: int) -> DataFrame:
    halves = _halves(prints.select("fingerprint"))
    full = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > crowd)
    return halves.join(full, "half", "left_semi").select("fingerprint").distinct()


def _indexed_links(prints: DataFrame, crowded: DataFrame, max_distance: int) -> DataFrame:
    """Links of which at least one end is not crowded."""
    marked = prints.join(crowded.withColumn("many", F.lit(True)), "fingerprint", "left")
    many = marked.select("fingerprint", F.coalesce("many", F.lit(False)).alias("many"))
    entries = (
        _halves(many)
        .select("fingerprint", "many", "half", F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("bit"))
        .withColumn("key", F.expr("CASE WHEN bit < 0 THEN half ELSE half ^ shiftleft(1L, bit) END"))
        .select("key", "fingerprint", "many", "bit")
    )
    a, b = entries.filter("NOT many").alias("a"), entries.alias("b")
    # Of the keys at which a pair meets, one order of the flipped bits is enough.
    once = F.expr("(a.bit < b.bit OR a.bit + b.bit = -2)")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    # Sizes are estimated without the entries that explode() adds, so a broadcast is ruled out here.
    return a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & once & near & F.expr("a.fingerprint != b.fingerprint")).select(
        F.col("a.fingerprint").alias("one"), F.col("b.fingerprint").alias("other")
    )


def _ball(radius: int) -> list[int]:
    """All 64-bit values with at most ``radius`` set bits, as signed numbers."""
    found = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [x - (1 << 64) if x >> 63 else x for x in found]


def _point_links(crowded: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect crowded fingerprints exactly as all pairs within the distance would.

    Odd distances need one more bit on one side, so each point also notes who is how far away.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    around = F.explode(F.array(*map(F.lit, _ball(far)))).alias("flip")
    points = crowded.select("fingerprint", around).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"),
        (F.bit_count("flip") <= near).alias("close"),
    )
    # The smallest close fingerprint is within the distance of all others around the point.
    least = F.min(F.when(F.col("close"), F.col("fingerprint"))).over(Window.partitionBy("point"))
    return points.select(F.col("fingerprint").alias("one"), least.alias("other")).filter("one != other").distinct()


def near_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4, crowd: int = 64) -> DataFrame:
    """Every document's fingerprint and group: doc_id, fingerprint (16 hex digits), component_id.

    A group is what links of at most ``max_distance`` (0 to 5) bits connect; ``component_id`` is its
    smallest doc_id.  Texts without words have fingerprint zero and link like any other; NULL texts
    count as empty.  Rows with a NULL doc_id belong to groups but name one only if all its ids are
    NULL.  ``crowd`` changes how links are found, not which.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be 0 to 5: halves are searched up to two bits away")
    found = stored(fingerprints(docs, shingle), "fingerprints")
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    crowded = stored(_crowded(prints, crowd), "crowded")
    links = _indexed_links(prints, crowded, max_distance)
    if not crowded.isEmpty():
        links = links.union(_point_links(crowded, max_distance))
    roots = components(links)
    linked = prints.join(roots, prints["fingerprint"] == roots["node"])
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(roots.join(least, "component").select("node", "component_id"), "groups")
    return (
        found.join(prints, "fingerprint")
        .join(named, F.col("fingerprint") == F.col("node"), "left")
        .select(
            "doc_id",
            F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
            F.coalesce("component_id", "least_id").alias("component_id"),
        )
    )
