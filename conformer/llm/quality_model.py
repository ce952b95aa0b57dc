"""Quality of texts by gradient-boosted trees over document statistics.

Statistics are put into histogram bins once; every tree then splits on sums of gradients per bin.  All
trees have the same depth, so they lie in flat arrays, and numpy walks many documents through
all trees at once, one level per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.llm.quality_rules import measure
from conformer.llm.sampling import fold, held_out, sample_rows
from conformer.llm.text import filter_texts, map_texts

STATISTICS = (
    "log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "words_per_line",
    "capitals", "stutters", "distinct_words", "digits", "end_marks", "long_words",
)


def statistics(text: bytes) -> tuple[float, ...]:
    """The statistics of one text, in the order of ``STATISTICS``; shares are per word or line."""
    words, chars, symbols, same_lines, repeated, lines, capitals, stutters = measure(text)
    each, n = text.split(), max(1, words)
    return (
        float(np.log1p(words)),
        chars / n,
        symbols / n,
        same_lines / max(1, lines),
        repeated / n,
        words / max(1, lines),
        capitals / max(1, chars),
        stutters / n,
        len(set(each)) / n,
        sum(map(text.count, (b"0", b"1", b"2", b"3", b"4", b"5", b"6", b"7", b"8", b"9"))) / max(1, chars),
        sum(map(text.count, (b".", b"!", b"?"))) / n,
        sum([len(w) > 12 for w in each]) / n,
    )


def table(texts: list[bytes]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))


@dataclass
class Trees:
    """Trees of equal depth: split statistic and limit of each inner node, value of each leaf."""

    column: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        trees, inner = self.column.shape
        node, rows, every = np.zeros((len(x), trees), int), np.arange(len(x))[:, None], np.arange(trees)
        while trees and len(x) and node[0, 0] < inner:
            right = x[rows, self.column[every, node]] > self.limit[every, node]
            node = 2 * node + 1 + right
        total = self.leaf[every, node - inner].sum(1) if trees else np.zeros(len(x))
        return 1 / (1 + np.exp(-(self.base + total).clip(-50, 50)))


def train(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, smooth: float = 5.0) -> Trees:
    """Boosted trees for labels 0 and 1; with no labels at all every score is one half."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner, width = 2**depth - 1, x.shape[1]
    base = float(np.log(share / (1 - share)))
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if len(set(y.tolist())) < 2:
        return model
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(limits, x.T)], 1)
    total = np.full(len(x), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(x), int)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            best = np.full(n, 1e-6)
            for c in range(width):
                cell = (node - first) * bins + binned[:, c]
                g, h = (np.bincount(cell, v, n * bins).reshape(n, bins) for v in (gradient, weight))
                left_g, left_h, all_g, all_h = g.cumsum(1), h.cumsum(1), g.sum(1)[:, None], h.sum(1)[:, None]
                gain = left_g**2 / (left_h + smooth) + (all_g - left_g) ** 2 / (all_h - left_h + smooth) - all_g**2 / (all_h + smooth)
                gain = gain[:, : len(limits[c])]
                at = gain.argmax(1)
                better = gain[np.arange(n), at] > best
                best[better] = gain[np.arange(n), at][better]
                model.column[t, first + np.flatnonzero(better)] = c
                model.limit[t, first + np.flatnonzero(better)] = limits[c][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.column[t, node]] > model.limit[t, node])
        leaves = node - inner
        sums = (np.bincount(leaves, v, inner + 1) for v in (gradient, weight))
        model.leaf[t] = rate * next(sums) / (next(sums) + smooth / 5)
        total += model.leaf[t, leaves]
    return model


def fitted(docs: DataFrame, labels: DataFrame, folds: int = 5, fold_held: int = 0, sample: int = 10_000) -> Trees:
    """Trees for the labelled documents outside the fold ``fold_held``.

    ``sample`` bounds how many labelled documents are learned from; only their statistics leave the tasks.
    """
    marks = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ids = docs.filter(~held_out(docs, folds, fold_held)).select("doc_id").distinct()
    chosen = sample_rows(ids.join(marks, "doc_id"), sample).cache()
    names = {f"s{i}": "double" for i in range(len(STATISTICS))}
    texts = docs.select("doc_id", "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    rows = map_texts(texts, names, lambda: lambda batch: table(batch).T).join(chosen, "doc_id").collect()
    chosen.unpersist()
    rows.sort(key=lambda r: tuple(r))
    x = np.array([[r[n] for n in names] for r in rows], float).reshape(-1, len(STATISTICS))
    return train(x, np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold_held: int = 0, threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score (0 to 1) and predicted (1 or 0).

    ``labels`` has doc_id and quality.  NULL and empty texts are scored by their statistics, all zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted(docs, labels, folds, fold_held))
    scores = map_texts(docs, {"score": "double"}, lambda: lambda texts: (shared.value.score(table(texts)),))
    return scores.select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), folds) == fold_held, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, fold_held: int = 0, threshold: float = 0.3) -> DataFrame:
    """The documents predicted to be of good quality, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted(docs, labels, folds, fold_held))
    return filter_texts(docs, lambda: lambda texts: shared.value.score(table(texts)) >= threshold)
