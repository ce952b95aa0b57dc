"""Long-form catalog datasets against DuckDB, marker binding, and exact ordinals under skew."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from conformer.operators.ordinals import ordinal_within
from conformer.sources.catalog import bound_query

ZONES = ["sf0.001", "sf0.01", "odd"]
FIELDS = {
    "history": ("history_id", "history_type_id", "description", "changed_at"),
    "workflow": ("node_id", "stage_id", "workflow_id"),
}


def _ts(v):
    if v is None:
        return None
    return dt.datetime.fromisoformat(v) if isinstance(v, str) else v


def test_marker_binding_leaves_literals_alone(spark):
    df = spark.createDataFrame([(1, "a?b"), (2, ":x")], "id int, s string")
    out = bound_query(
        spark,
        "SELECT id, s, '?' AS q, ':m' AS lit FROM {t} WHERE id = :m OR id = :m + 1",
        {"m": 1},
        {"t": df},
    )
    assert sorted(out.collect()) == [(1, "a?b", "?", ":m"), (2, ":x", "?", ":m")]


def test_ordinals_exact_with_one_hot_key(spark):
    # A made-up skewed input: key 1 holds most rows, with exact repeats and NULL order values.
    rows = [(1, i % 997, None if i % 50 == 0 else i % 13) for i in range(20000)]
    rows += [(k, i, i % 3) for k in range(2, 40) for i in range(30)]
    rows += [(3, 5, 1)] * 4
    df = spark.createDataFrame(rows, "k int, a int, b int")
    out = ordinal_within(df, ["k"], ["a", F.col("b").desc_nulls_last()], partitions=7)
    got = sorted(out.collect(), key=lambda r: (r.k, r.ordinal))
    by_key: dict[int, list] = {}
    for r in got:
        by_key.setdefault(r.k, []).append(r)
    for k, rs in by_key.items():
        assert [r.ordinal for r in rs] == list(range(1, len(rs) + 1)), k
        keys = [(r.a, -(r.b if r.b is not None else -10**9)) for r in rs]
        assert keys == sorted(keys), k
    assert len(got) == len(rows)
    assert Counter((r.k, r.a, r.b) for r in got) == Counter(rows)


def test_running_max_in_blocks_matches_window(spark):
    from pyspark.sql import Window

    from conformer.operators.running import max_before

    # Made-up history: object 1 holds most rows, ids are unique and times jump back and forth.
    rows = [(i, 1 if i % 4 else 2 + i % 5, None if i % 17 == 0 else (i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, k int, v int")
    got = max_before(df, ["k"], "id", "v", "prior", block=64)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("prior", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(expected.collect())
