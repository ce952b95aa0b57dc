"""Registrations and loads: reference SQL, unique keys, and second runs that add nothing."""

from __future__ import annotations

import pytest

from conformer import queries as Q
from conformer.plans import refresh, registration
from conformer.plans import registration_sql as S
from conformer.sources.tables import SCHEMAS, Tables
from conformer.sources.versioned import VersionedTable
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_for, spark_rows


@pytest.mark.parametrize("zone", ["sf0.001", "sf0.01", "odd"])
def test_results_equal_sql(spark, scratch_dir, zone):
    tables_dir, con = str(data_dir() / zone), duckdb_for(data_dir() / zone)
    assert_same(Q.party_registration(spark, tables_dir, scratch_dir), con, S.PARTY_REGISTRATION, zone)
    assert_same(Q.organisation_load(spark, tables_dir, state_dir=scratch_dir), con, S.ORGANISATION_LOAD, zone)


def test_second_runs_add_nothing(spark, scratch_dir):
    tables_dir = str(data_dir() / "sf0.001")
    party = Tables(spark, tables_dir)["party"]
    added = Q.party_registration(spark, tables_dir, scratch_dir)
    registry = VersionedTable(spark, f"{scratch_dir}/party").read()
    assert added.count() > 0 and registry.count() == party.count() + added.count()
    assert party.exceptAll(registry).count() == 0
    new_keys = {r.party_key for r in added.collect()}
    assert len(new_keys) == added.count() and not new_keys & {r.party_key for r in party.collect()}
    assert registration.party_registration(spark, tables_dir, scratch_dir, registry).count() == 0

    # With the new keys, a load reaches the records that had none.
    loaded = registration.organisation_load(spark, tables_dir, state_dir=scratch_dir, registry=registry)
    assert new_keys <= {r.party_key for r in loaded.collect()}
    again = registration.organisation_load(spark, tables_dir, state_dir=scratch_dir, target=loaded, registry=registry)
    assert spark_rows(again) == spark_rows(loaded)
    every = Tables(spark, tables_dir).with_tables(organisation=loaded, party=registry)
    for since in (None, refresh.DEFAULT_SINCE):
        assert refresh.unmatched_changes(every, refresh.RefreshParams(since=since)).count() == 0


def test_ids_that_need_correction_or_have_a_key(spark):
    """Made-up ids: padded, empty, of a person, deleted, registered elsewhere, and of both kinds."""
    rows = {
        "entity": [(i, k, None, d) for i, k, d in [("a", "B", False), (" b", "B", False), ("", "B", False), ("c", "P", False), ("d", "B", None), ("e", "B", False), ("f", "B", False), ("g", "B", False)]],
        "party": [(41, "e", 4), (97, "f", 1)],
        "ref_data": [(c, None, None, False) for c in ("CM-DATAC|g", "CM-DATAA|h", "CM-MTROP|h", "CM-METER|i", "CM-DATAC|ZZ1", "CM-DATAC|j ")],
    }
    t = Tables(spark, "unused", {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})
    got = sorted(map(tuple, registration.new_registrations(t).collect()))
    assert got == [("a", 98, 3, "business"), ("f", 99, 3, "business"), ("g", 100, 3, "business"), ("h", 101, 3, "provider")]
    empty = t.with_tables(party=t["party"].where("false"))
    assert min(r.party_key for r in registration.new_registrations(empty).collect()) == 1
