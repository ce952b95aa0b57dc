"""Near duplicates by MinHash against all pairs of full shingle sets, over small made-up documents."""

from __future__ import annotations

import random

import pytest

from conformer.llm import minhash

#: Invented texts: NULL, empty, blank, and fewer words than a shingle.
ODD = [None, "", " \n", "one two", "ONE two", "one two three"]


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for (i, _), g in zip(rows, group):
        ids[g] = min(i, ids.get(g, i))
    return {(i, len(s), ids[g], i == ids[g]) for (i, _), s, g in zip(rows, sets, group)}


@pytest.fixture(scope="module")
def rows():
    r, texts = random.Random(4), list(ODD)
    for length in (8, 30, 120, 120, 400):
        base = [r.choice("abcdefghijklmnopqrstuvwxyz") + str(r.randint(0, 99)) for _ in range(length)]
        for _ in range(40):
            copy = list(base)
            for _ in range(r.randint(0, max(1, length // 20))):
                copy[r.randrange(length)] = str(r.random())
            texts.append(" ".join(copy))
            base = copy if r.random() < 0.2 else base
    return list(zip(r.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("size,percent,block", [(4, 80, 1024), (4, 80, 3), (5, 90, 1024)])
def test_groups_equal_all_pairs(spark, monkeypatch, rows, size, percent, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, shingles string, size int")
    got = minhash.near_duplicates(docs, size, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = got.collect()
    assert len(found) == len(rows)
    assert set(map(tuple, found)) == expected(rows, size, percent)


def test_missing_and_repeated_ids(spark):
    text = "a text of some words that repeats"
    rows = [(None, text), (7, text), (7, "another text with the same number"), (None, "stands alone here today"), (None, None)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 4, 7, False), (7, 4, 7, True), (7, 3, 7, True), (None, 1, None, True), (None, 0, None, True)], key=str
    )


def test_empty_table_and_bad_similarity(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(none).count() == 0
    with pytest.raises(ValueError):
        minhash.near_duplicates(none, percent=50)
