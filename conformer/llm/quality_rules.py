"""Quality rules as a ledger: measured once, judged by any policy.

Each text is measured in one pass.  Every rule turns the measurements into one failure bit, and the
ledger keeps the measurements and the bits of all rules.  A policy is a version name and the rules it
applies, so changing a policy, comparing two or finding what each rule alone costs (``ablation``)
works on the small ledger and never reads the texts again.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.llm.text import annotate_texts, free_name, map_texts

SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
CONTINUED = bytes(range(0x80, 0xC0))
WINDOW = 8

MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_lines": "bigint",
    "n_upper": "bigint",
    "n_stutters": "bigint",
}

#: Rules by name: whether a text with these measurements fails.  They take a row or a Spark struct.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "long_words": lambda m: m["word_chars"] > 30 * m["n_words"],
    "shouting": lambda m: 10 * m["n_upper"] > 4 * m["word_chars"],
    "stutter": lambda m: 3 * m["n_stutters"] > m["n_words"],
}
BASE = ("few_words", "repeated_passages")

#: Policies by version: the rules that each applies.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols"),
    "v2": tuple(RULES),
}
LATEST = "v2"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more in the text."""
    seen = Counter(zip(*(words[i:] for i in range(WINDOW))))
    if len(seen) == max(0, len(words) - WINDOW + 1):
        return 0
    covered = end = 0
    for at, window in enumerate(zip(*(words[i:] for i in range(WINDOW)))):
        if seen[window] > 1:
            covered += at + WINDOW - max(end, at)
            end = at + WINDOW
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.split()
    joined = b"".join(words)
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    return (
        len(words),
        len(joined.translate(None, CONTINUED)),
        len(text.translate(None, NOT_SYMBOLS)),
        lines.total() - len(lines),
        repeated_words(words),
        lines.total(),
        len(joined.translate(None, NOT_CAPITALS)),
        sum(map(eq, words, words[1:])),
    )


def _measured(texts: list[bytes]) -> list[tuple]:
    return list(zip(*map(measure, texts))) or [()] * len(MEASURES)


def bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def mask(policy: str) -> int:
    """The failure bits that a policy looks at."""
    return sum(map(bit, POLICIES[policy]))


def failures(row: Column) -> Column:
    """All failure bits as one number, computed from a struct of the measurements."""
    bits = (F.when(fails(row), bit(rule)).otherwise(0) for rule, fails in RULES.items())
    return reduce(Column.bitwiseOR, bits).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failed``, the bits of the rules it fails.

    NULL and empty texts have no words and fail ``few_words``.
    """
    return map_texts(docs, MEASURES, lambda: _measured).withColumn("failed", failures(F.struct(*MEASURES)))


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes the policy."""
    return (F.col("failed") if failed is None else failed).bitwiseAND(F.lit(mask(policy))) == 0


def kept_documents(docs: DataFrame, policy: str = LATEST) -> DataFrame:
    """The documents that pass a policy, all columns unchanged; rows with one text fare alike.

    Each document carries its measurements until the policy has judged its failure bits, as in the ledger.
    """
    name = free_name(docs, "measured")
    measured = annotate_texts(docs, name, MEASURES, lambda: _measured)
    return measured.filter(passes(policy, failures(F.col(name)))).drop(name)


def ablation(rows: DataFrame, policy: str = LATEST) -> DataFrame:
    """What each rule of a policy does: rule, n_failed, and n_failed_alone by this rule only.

    The ledger is first reduced to one row per combination of bits.
    """
    combined = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bit(r)).cast("long").alias("bit")) for r in POLICIES[policy])))
    return (
        combined.select("failed", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone"),
        )
    )
