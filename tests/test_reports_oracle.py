"""Report outputs against their reference SQL, at two scales and on the odd-rows tables."""

from __future__ import annotations

import pytest

from conformer import queries as Q
from conformer.plans import reports_sql as S
from conformer.plans import timeline_sql as TS
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_for

ZONES = ["sf0.001", "sf0.01", "odd"]

CASES = {
    "status_change_history": (Q.status_change_history, S.STATUS_CHANGE_HISTORY),
    "valid_workflow_objects": (Q.valid_workflow_objects, S.VALID_WORKFLOW_OBJECTS),
    "invalid_workflow_positions": (Q.invalid_workflow_positions, S.INVALID_WORKFLOW_POSITIONS),
    "latest_status_change": (Q.latest_status_change, S.LATEST_STATUS_CHANGE),
    "status_transition_counts": (Q.status_transition_counts, S.STATUS_TRANSITION_COUNTS),
    "malformed_history_payloads": (Q.malformed_history_payloads, S.MALFORMED_HISTORY_PAYLOADS),
    "history_late_rows": (Q.history_late_rows, S.HISTORY_LATE_ROWS),
    "workflow_state": (Q.workflow_state, S.WORKFLOW_STATE),
    "mapping_state_summary": (Q.mapping_state_summary, S.MAPPING_STATE_SUMMARY),
    "mapping_state_gaps": (Q.mapping_state_gaps, S.MAPPING_STATE_GAPS),
    "report_header": (Q.report_header, S.REPORT_HEADER),
    "mapping_header_conflicts": (Q.mapping_header_conflicts, S.MAPPING_HEADER_CONFLICTS),
    "report_parameters": (Q.report_parameters, S.REPORT_PARAMETERS),
    "report_bundle": (Q.report_bundle, S.REPORT_BUNDLE),
    "mapping_report_for_id": (Q.mapping_report_for_id, S.MAPPING_REPORT_FOR_ID),
    "bundle_sizes": (Q.bundle_sizes, S.BUNDLE_SIZES),
    "workflow_state_timeline": (Q.workflow_state_timeline, TS.WORKFLOW_STATE_TIMELINE),
    "report_as_of": (Q.report_as_of, TS.REPORT_AS_OF),
    "report_dataset_drift": (Q.report_dataset_drift, TS.REPORT_DATASET_DRIFT),
}


@pytest.fixture(scope="module", params=ZONES)
def zone(request):
    path = data_dir() / request.param
    return str(path), duckdb_for(path)


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, zone, name):
    tables_dir, con = zone
    fn, sql = CASES[name]
    assert_same(fn(spark, tables_dir), con, sql, f"{name} @ {tables_dir}")
