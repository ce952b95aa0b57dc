"""How the wording of each source differs from its language and from the other sources.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.  A language keeps the
terms that enough of its documents contain.  Every source, and the language as a whole, gives each
kept term a smoothed share, and two shares p and q of a term diverge by (p - q)^2 / (p + q).  All
shares and divergences are whole numbers, so results do not depend on the order of addition.

Equal texts of a language are read once, with the number of copies in each source as weights.
Sources are then compared sparsely: terms that neither or only one of two sources uses contribute
sums that follow from how many terms occur how often, so only terms that both use are looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.sources.scratch import stored

#: Maps A-Z to a-z and every other ASCII byte but letters to a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: The sum of all shares that a source or language gives away, before each is rounded down.
WHOLE = 1_000_000_000

DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 10),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
occurring AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT g.lang, g.source, k.term, count(w.term) AS n
    FROM occurring g JOIN kept k USING (lang) LEFT JOIN words w USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT lang, source, term, n,
        1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p
    FROM counts JOIN sizes USING (lang)
),
whole AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL) JOIN sizes USING (lang)
),
values_found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
            WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM occurring a JOIN occurring b ON a.lang = b.lang AND a.source != b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q)
    FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM values_found
QUALIFY part = 'pair' OR rank <= 10
"""


def _copies(docs: DataFrame) -> DataFrame:
    """Every distinct text of a language, with its number of copies in each source."""
    keyed = docs.select("lang", "source", "text", F.sha2("text", 256).alias("digest"))
    copies = (
        keyed.groupBy("lang", "digest", "source")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("lang", "digest")
        .agg(F.collect_list("source").alias("sources"), F.collect_list("n").alias("copies"))
    )
    return keyed.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])


def _term_counts(docs: DataFrame, block: int = 400_000) -> DataFrame:
    """Rows (lang, source, term, n, docs) that add up to the occurrences of terms and the documents with them."""
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, within) in found.items():
                n, terms = len(counts), pa.array(list(counts), pa.binary())
                columns = [pa.array([lang] * n), pa.array([source] * n), terms.cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(list(map(within.__getitem__, counts)), pa.int64())], names)
            found.clear()

        for batch in batches:
            for lang, text, sources, copies in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.translate(TERM_BYTES).split()
                if not terms:
                    continue
                own = Counter(terms)
                for source, n in zip(sources, copies):
                    counts, within = found.setdefault((lang, source), (Counter(), Counter()))
                    if n == 1:
                        counts.update(terms)
                        within.update(own.keys())
                    else:
                        counts.update({w: c * n for w, c in own.items()})
                        within.update(dict.fromkeys(own, n))
            if sum(len(counts) for counts, _ in found.values()) > block:
                yield from rows()
        yield from rows()

    distinct = _copies(docs).select("lang", F.col("text").cast("binary").alias("text"), "sources", "copies")
    return distinct.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def share(n: Column, total: Column, kinds: Column) -> Column:
    """The share of a term that occurs ``n`` times among ``total`` occurrences of ``kinds`` terms."""
    exact = F.lit(WHOLE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return 1 + F.call_function("div", exact, (total + 2 * kinds).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed divergence of every two sources of a language, in both directions.

    Starts from the sum if neither source used any term, and corrects it for the terms that one
    source uses and then for those that both use.
    """
    a = groups.select("lang", F.col("source").alias("a"), F.col("unused").alias("pa"), "kinds")
    b = groups.select("lang", F.col("source").alias("b"), F.col("unused").alias("pb"))
    both = a.join(b, "lang").filter("a != b")
    neither = divergence(F.col("pa"), F.col("pb"))

    levels = cells.groupBy("lang", F.col("source").alias("a"), "p").agg(F.count(F.lit(1)).alias("terms"))
    one = (
        levels.join(both, ["lang", "a"])
        .groupBy("lang", "a", "b")
        .agg(F.sum(F.col("terms") * (divergence(F.col("p"), F.col("pb")) - neither)).alias("value"))
    )
    shared = cells.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "unused"))).alias("uses"))
    met = (
        shared.select("lang", "uses", F.posexplode("uses").alias("at", "x"))
        .select("lang", "x", F.explode(F.expr("slice(uses, at + 2, size(uses))")).alias("y"))
        .select("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), *(F.col(f"{s}.{c}").alias(s + c[0]) for s in "xy" for c in ("p", "unused")))
    )
    change = (
        divergence(F.col("xp"), F.col("yp"))
        - divergence(F.col("xp"), F.col("yu"))
        - divergence(F.col("xu"), F.col("yp"))
        + divergence(F.col("xu"), F.col("yu"))
    )
    two = met.groupBy("lang", "a", "b").agg(F.sum(change).alias("value"))
    parts = both.select("lang", "a", "b", (F.col("kinds") * neither).alias("value"))
    for part in (one, two):
        parts = parts.union(part).union(part.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    summed = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return summed.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` holds every other source of the language and how far the two diverge over all kept
    terms.  Part ``term`` holds the ``top_terms`` kept terms that the source uses more than its language
    does.  Ranks count from 1, greatest value first, then by item.  NULL texts, languages and sources
    count as empty strings.  A source without terms still appears, and so does one whose language keeps
    no term; its divergences are then 0.
    """
    rows = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_term = _term_counts(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(
        by_term.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .filter(F.col("docs") >= least_docs)
        .drop("docs"),
        "terms",
    )
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"), F.sum("lang_n").alias("lang_total"))
    used = terms.select("lang", "term", "lang_n", F.explode("uses").alias("use")).select("lang", "term", "lang_n", "use.*")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (
        rows.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, zero).alias(c) for c in ("total", "kinds", "lang_total")))
        # A language without kept terms has nothing to share out; its sources then diverge by nothing.
        .withColumn("unused", F.when(F.col("kinds") > 0, share(zero, F.col("total"), F.col("kinds"))).otherwise(1))
    )
    groups = stored(groups, "sources")
    cells = stored(
        used.join(groups, ["lang", "source"]).select(
            "lang",
            "source",
            "term",
            share(F.col("n"), F.col("total"), F.col("kinds")).alias("p"),
            share(F.col("lang_n"), F.col("lang_total"), F.col("kinds")).alias("q"),
            "unused",
        ),
        "shares",
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    own = cells.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    best = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return _pairs(cells, groups).withColumn("rank", F.row_number().over(order)).union(best)
