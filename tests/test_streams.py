"""Streaming jobs: any order and split of arrival, restarts, and equality with the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer import queries as Q
from conformer.sources.tables import read_table
from conformer.streaming.refresh import STREAMED_TABLES, run_organisation_refresh_stream
from conformer.streaming.state import BatchStore, bucket_of
from conformer.streaming.workflow import run_workflow_state_stream
from tests.conftest import data_dir


def _split(spark, tables_dir, name, out_dir, parts, seed):
    """Write a table as ``parts`` files of shuffled rows, in two arrival folders (first, rest)."""
    df = read_table(spark, tables_dir, name).withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    staged = os.path.join(out_dir, "_all", name)
    df.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def _arrive(staged, files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.link(os.path.join(staged, f), os.path.join(target, f))


@pytest.mark.parametrize("zone", ["sf0.001", "odd"])
def test_workflow_state_stream_equals_batch(spark, scratch_dir, zone):
    tables_dir = str(data_dir() / zone)
    staged, files = _split(spark, tables_dir, "object_history", scratch_dir, 6, 7)
    arrival = os.path.join(scratch_dir, "arrive", "object_history")
    state_dir = os.path.join(scratch_dir, "state")
    _arrive(staged, files[:3], arrival)
    run_workflow_state_stream(spark, tables_dir, arrival, state_dir, max_files_per_trigger=1)
    _arrive(staged, files[3:], arrival)
    first = run_workflow_state_stream(spark, tables_dir, arrival, state_dir, max_files_per_trigger=2)
    expected = sorted(Q.workflow_state(spark, tables_dir).collect())
    assert sorted(first.collect()) == expected
    # A restart with nothing new changes nothing.
    again = run_workflow_state_stream(spark, tables_dir, arrival, state_dir)
    assert sorted(again.collect()) == expected


@pytest.mark.parametrize("zone", ["sf0.001", "odd"])
def test_change_set_stream_equals_batch(spark, scratch_dir, zone):
    tables_dir = str(data_dir() / zone)
    state_dir = os.path.join(scratch_dir, "state")
    pieces = {name: _split(spark, tables_dir, name, scratch_dir, 3, 11 + i) for i, name in enumerate(STREAMED_TABLES)}
    dirs = {name: os.path.join(scratch_dir, "arrive", name) for name in STREAMED_TABLES}
    # Reference rows arrive first and entities last, so late rows must change earlier results.
    for name in STREAMED_TABLES:
        staged, files = pieces[name]
        _arrive(staged, files[:1] if name != "entity" else [], dirs[name])
    run_organisation_refresh_stream(spark, tables_dir, dirs, state_dir=state_dir, max_files_per_trigger=1)
    for name in STREAMED_TABLES:
        staged, files = pieces[name]
        _arrive(staged, files[1:] if name != "entity" else files, dirs[name])
    state = run_organisation_refresh_stream(spark, tables_dir, dirs, state_dir=state_dir, max_files_per_trigger=2)
    expected = sorted(Q.organisation_change_set(spark, tables_dir).collect())
    assert sorted(state.collect()) == expected


def test_streams_without_any_file_yet(spark, scratch_dir):
    tables_dir = str(data_dir() / "sf0.001")
    dirs = {name: os.path.join(scratch_dir, name) for name in (*STREAMED_TABLES, "object_history")}
    for path in dirs.values():
        os.makedirs(path)
    states = run_workflow_state_stream(spark, tables_dir, dirs["object_history"], os.path.join(scratch_dir, "w"))
    assert states.collect() == []
    changes = run_organisation_refresh_stream(spark, tables_dir, dirs, state_dir=os.path.join(scratch_dir, "r"))
    assert changes.collect() == []


def test_rows_of_a_batch_without_commit_are_not_read(spark, scratch_dir):
    store, schema = BatchStore(spark, scratch_dir), T.StructType([T.StructField("id", T.StringType())])
    rows = spark.createDataFrame([("a",), ("b",), (None,)], schema)
    stopped = store.begin(0)
    stopped.append("t", rows, F.col("id"))
    assert stopped.rows("t", schema).count() == 3
    assert store.rows("t", schema).count() == 0 and not store.committed(0)
    again = store.begin(0)
    again.append("t", rows, F.col("id"))
    again.commit()
    assert store.committed(0) and store.rows("t", schema).count() == 3
    bucket = rows.where("id = 'a'").select(bucket_of(F.col("id"))).first()[0]
    assert "a" in [r.id for r in store.rows("t", schema, [bucket]).collect()]
