"""Groups through shared numbers: chains, repeated rows and placeholders."""

from __future__ import annotations

import random

from conformer.operators.groups import linked_groups


def _expected(pairs):
    """Groups by repeated merging of sets."""
    groups: list[set] = []
    by_key: dict = {}
    for m, k in pairs:
        if m is not None and k is not None:
            by_key.setdefault(k, set()).add(m)
    for members in by_key.values():
        touching = [g for g in groups if g & members]
        groups = [g for g in groups if not g & members] + [members.union(*touching)]
    return {m: min(g) for g in groups if len(g) > 1 for m in g}


def test_linked_groups(spark):
    rng = random.Random(5)
    chain = [(f"c{i:03d}", f"k{j}") for i in range(60) for j in (i, i + 1)]
    rng.shuffle(chain)
    loose = [(f"x{rng.randrange(60):02d}", f"n{rng.randrange(70)}") for _ in range(80)]
    odd = [("alone", "a1"), ("alone", "a1"), ("alone", "a2"), (None, "k1"), ("c000", None)]
    pairs = chain + loose + odd
    got = linked_groups(spark.createDataFrame(pairs, "m string, k string"), "m", "k")
    assert got.columns == ["m", "group_id"]
    rows = got.collect()
    assert len(rows) == len({r.m for r in rows})
    assert {r.m: r.group_id for r in rows} == _expected(pairs)


def test_no_pairs(spark):
    assert linked_groups(spark.createDataFrame([], "m string, k string"), "m", "k").collect() == []
