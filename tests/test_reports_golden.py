"""Hand-written rows for the report outputs.  All rows below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conformer.plans import reports as R
from conformer.plans import timeline as L
from conformer.sources.tables import SCHEMAS, Tables

MAPPING, OTHER, CHANGE, COMMENT = 10, 11, 20, 21


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def to(status: str) -> str:
    return f'{{"fromNode": "n", "toStatus": "{status}"}}'


@pytest.fixture(scope="module")
def zone(spark) -> Tables:
    frames = {
        "code_xref": [
            ("ObjectType", "APP", "MM_MAPPING", str(MAPPING)),
            ("HistoryType", "APP", "STATUSCHANGE", str(CHANGE)),
            ("WorkflowStage", "APP", "1", "Draft"),
            ("Workflow", "APP", "5", "Review"),
        ],
        "mapping_details": [
            (1, "one", "a", None, None, None, None),
            (1, "one", "b", "x", None, None, None),
            (2, "two", None, None, None, None, None),
            (3, "three", None, None, None, None, None),
            (4, "four", None, None, None, None, None),
        ],
        # Mapping 3 is in a stage that is not defined, mapping 4 nowhere.
        "workflow_status": [(1, MAPPING, 7, 1, 5), (2, MAPPING, 7, 1, 5), (3, MAPPING, 7, 9, 5), (4, OTHER, 7, 1, 5)],
        "object_history": [
            (1, 1, MAPPING, CHANGE, to("Open"), at(1)),
            (2, 1, MAPPING, CHANGE, to("Open"), at(1, 6)),
            (3, 1, MAPPING, CHANGE, to("Lost"), at(3)),
            (4, 1, MAPPING, CHANGE, to("Done"), at(3)),
            (5, 1, MAPPING, CHANGE, "not json", at(3, 12)),
            (6, 1, MAPPING, CHANGE, to("Open"), at(5)),
            (7, 1, MAPPING, CHANGE, to("Late"), None),
            (8, 1, MAPPING, COMMENT, to("Comment"), at(9)),
            (9, 3, MAPPING, CHANGE, "{}", at(2)),
        ],
        "export_log": [
            (1, 1, "history", 8, at(1)),
            (2, 1, "history", 9, at(1)),
            (3, 1, "history", None, at(2)),
            (4, 1, "workflow", 1, None),
            (5, 3, "history", 0, at(1)),
            (6, 3, "workflow", 2, at(1)),
            (7, 8, "comments", 3, at(1)),
        ],
    }
    return Tables(spark, "unused", {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_header_is_the_greatest_row(zone):
    assert rows(R.report_header(zone).where("map_id < 3")) == {(1, "b", "x", None, None, None), (2, None, None, None, None, None)}


def test_state_is_the_latest_timed_change(zone):
    assert rows(R.workflow_state(zone)) == {(1, 6, "Open")}


def test_bundle_holds_parameters_and_sorted_datasets(zone):
    fixed = {"SUBREPORT_DIR": "/sub/", "LICENSEDTO": "me", "FOOTER": "end"}

    def parameters(map_id, first=None, second=None, **state):
        header = {f"USER_DEFINED_FIELD{i}": v for i, v in enumerate((first, second, None, None, None), 1)}
        return fixed | {"MAPID": str(map_id)} | header | state

    changes = [to("Open"), to("Open"), to("Lost"), to("Done"), "not json", to("Open"), to("Late"), to("Comment")]
    times = [at(1), at(1, 6), at(3), at(3), at(3, 12), at(5), None, at(9)]
    kinds = [CHANGE] * 7 + [COMMENT]
    found = {r.map_id: r for r in R.report_bundle(zone, R.ReportParams("/sub/", "me", "end")).collect()}
    assert {i: (r.parameters, list(map(tuple, r.history)), list(map(tuple, r.workflow))) for i, r in found.items()} == {
        1: (parameters(1, "b", "x", WORKFLOW_STATE="Open"), list(zip(range(1, 9), kinds, changes, times)), [(7, 1, 5)]),
        2: (parameters(2), [], [(7, 1, 5)]),
        3: (parameters(3), [(9, CHANGE, "{}", at(2))], [(7, 9, 5)]),
        4: (parameters(4), [], []),
    }


def test_gaps_name_the_first_reason(zone):
    assert rows(R.mapping_state_gaps(zone)) == {(2, "no_status_change"), (3, "undefined_workflow"), (4, "no_status")}


def test_payloads_without_a_status(zone):
    assert rows(R.malformed_history_payloads(zone)) == {(5, 1, "not_json"), (9, 3, "no_status")}


def test_timeline_joins_equal_neighbours_across_days(zone):
    assert rows(L.workflow_state_timeline(zone)) == {
        (1, at(1), at(3), "Open", 172800, 2),
        (1, at(3), at(3, 12), "Done", 43200, 1),
        (1, at(3, 12), at(5), None, 129600, 1),
        (1, at(5), None, "Open", None, 1),
        (3, at(2), None, None, None, 1),
    }


def test_report_as_of_undoes_later_edits(zone):
    edit = 30

    def was(field: str, old: str) -> str:
        return f'{{"field": "{field}", "old": {old}}}'

    edits = [
        (20, was("custom1", '"first"'), at(6)),
        (21, was("custom1", '"tied"'), at(6)),
        (22, was("custom1", '"second"'), at(5)),
        (23, was("custom2", "null"), at(6)),
        (24, was("custom3", "7"), at(6)),
        (25, '{"field": "custom3"}', at(6)),
        (26, was("Custom3", '"x"'), at(6)),
        (27, was("custom3", '"before"'), at(2)),
        (28, was("custom3", '"untimed"'), None),
    ]
    spark = zone.spark
    more = spark.createDataFrame([(i, 1, MAPPING, edit, text, when) for i, text, when in edits], SCHEMAS["object_history"])
    code = spark.createDataFrame([("HistoryType", "APP", "EDIT", str(edit))], SCHEMAS["code_xref"])
    edited = zone.with_tables(object_history=zone["object_history"].union(more), code_xref=zone["code_xref"].union(code))
    found = {r.map_id: r for r in L.report_as_of(edited, at(4)).collect()}
    header = [found[1].parameters[f"USER_DEFINED_FIELD{i}"] for i in range(1, 6)]
    assert header == ["second", None, None, None, None]
    assert found[1].parameters["WORKFLOW_STATE"] is None
    assert [h.history_id for h in found[1].history] == [1, 2, 3, 4, 5, 7, 27, 28]
    # Nothing is later than the last row, so the report is today's.
    today = {r.map_id: (r.parameters, r.history) for r in R.report_bundle(edited).collect()}
    assert {r.map_id: (r.parameters, r.history) for r in L.report_as_of(edited, at(9)).collect()} == today


def test_drift_compares_with_the_last_successful_export(zone):
    assert rows(L.report_dataset_drift(zone)) == {
        (1, "history", 9, 8, -1, "shrunk"),
        (1, "workflow", 1, 1, 0, "same"),
        (2, "history", None, 0, None, "new"),
        (2, "workflow", None, 1, None, "new"),
        (3, "history", 0, 1, 1, "grown"),
        (3, "workflow", 2, 1, -1, "shrunk"),
        (4, "history", None, 0, None, "new"),
        (4, "workflow", None, 0, None, "new"),
        (8, "comments", 3, None, None, "gone"),
    }
