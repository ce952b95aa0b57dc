"""Results do not depend on the session's time zone or on optimizer settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conformer import queries as Q
from conformer.functions.values import strict_date, strict_int
from conformer.plans import refresh as R
from conformer.plans import reports as P
from conformer.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture
def setting(spark):
    """Change session settings for one test."""
    before = {}

    def change(name, value):
        before.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_values_ending_in_a_newline_are_rejected(spark):
    rows = spark.createDataFrame([("12", "2024-01-02"), ("12\n", "2024-01-02\n")], "n string, d string")
    got = [tuple(r) for r in rows.select(strict_int("n"), strict_date("d")).collect()]
    assert got == [(12, dt.date(2024, 1, 2)), (None, None)]


def test_lag_across_a_clock_change(spark, setting):
    rows = [(1, 7, 1, dt.datetime(2024, 3, 10, 3, 0)), (2, 7, 1, dt.datetime(2024, 3, 10, 2, 0))]
    history = spark.createDataFrame(rows, "history_id long, object_id long, object_type_id int, changed_at timestamp_ntz")
    t = Tables(spark, "", {"object_history": history})
    for zone in ("UTC", "America/New_York"):
        setting("spark.sql.session.timeZone", zone)
        assert [r.lag_seconds for r in P.history_late_rows(t).collect()] == [3600]


def test_audit_text_of_a_skipped_hour(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    row = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    assert row.select(R._as_text(F.col("t"), row.schema["t"].dataType)).first()[0] == "2024-03-10 02:30:00"


def test_history_is_reduced_before_its_first_exchange(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    physical = Q.workflow_state(spark, str(data_dir() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = physical.split("\n")
    scan = next(i for i, line in enumerate(lines) if "description" in line and "FileScan" in line)
    above = next(i for i in range(scan, 0, -1) if "Exchange" in lines[i])
    assert any("partial_max" in line for line in lines[above:scan])
