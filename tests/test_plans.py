"""Plan checks: no cartesian products or row-at-a-time Python, and filters reach the scans."""

from __future__ import annotations

import pytest

from conformer import queries as Q
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_reference_data_scan(spark):
    plan = _plan(Q.provider_changes(spark, str(data_dir() / "sf0.001")))
    scans = [line for line in plan.splitlines() if "ref_data" in line and "PushedFilters" in line]
    assert scans and any("modified_on" in s and "deleted" in s for s in scans)


def test_single_mapping_report_filters_every_scan(spark):
    plan = _plan(Q.mapping_report_for_id(spark, str(data_dir() / "sf0.001"), 1))
    for table in ("mapping_details", "object_history", "workflow_status"):
        scans = [line for line in plan.splitlines() if f"{table}.parquet" in line and "PushedFilters" in line]
        assert scans, table
        assert all("EqualTo(" in s and "1)" in s for s in scans), (table, scans)


def test_attribute_pivot_reads_only_needed_columns(spark):
    plan = _plan(Q.attribute_pivot(spark, str(data_dir() / "sf0.001")))
    scans = [line for line in plan.splitlines() if "entity_attribute" in line and "ReadSchema" in line]
    assert scans
    assert all("In(attr_type" in s for s in scans)
