"""Periodic runs against a search of all stretches and periods, over made-up words."""

from __future__ import annotations

import random

from conformer.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch for every period, kept if no smaller period spans it."""
    n, runs = len(words), {}
    for q in range(1, n):
        i = 0
        while i + q < n:
            end = i + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - i >= max(6, 4 * q):
                runs.setdefault((i, end - i), q)
            i = end - q + 1
    return sorted((start, length, q) for (start, length), q in runs.items())


def test_runs_equal_a_search_of_all_periods():
    r = random.Random(9)
    for case in range(4000):
        alphabet = "ab" if case % 3 else "abcd"
        words = []
        while len(words) < r.randint(1, 90):
            part = [r.choice(alphabet) for _ in range(r.randint(1, 12))]
            words += part * r.choice([1, 1, 2, 4, 5, 7])
        words = [w.encode() for w in words]
        assert periodic_runs.find_runs(words) == plain_runs(words), b"".join(words)


def test_long_texts_of_one_word_or_line():
    assert periodic_runs.find_runs([b"go"] * 200_000) == [(0, 200_000, 1)]
    line = [str(i).encode() for i in range(700)]
    assert periodic_runs.find_runs([b"x", *line * 100]) == [(1, 70_000, 700)]


def test_documents(spark):
    texts = [None, "", "no runs here", "so a b  a b\na b a b a b end", "x x x x x x"]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(None, texts[4], "clash", 5), (2, texts[4], "clash", 5)]
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, start int"))
    lone = (1, "0,6,1\n", "x", 0, 6, 1)
    assert {tuple(r) for r in got.collect()} == {
        (0, 0, "", "", None, None, None),
        (1, 0, "", "", None, None, None),
        (2, 0, "", "no runs here", None, None, None),
        (3, 1, "1,10,2\n", "so a b end", 1, 10, 2),
        (4, *lone),
        (None, *lone),
        (2, *lone),
    }
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
