"""Hand-built cases for the refresh's semantic decisions, and properties of the update.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conformer.plans import refresh as R
from conformer.sources.tables import SCHEMAS, Tables
from tests.conftest import data_dir

NEW = dt.datetime(2024, 11, 5, 8, 0)
OLD = dt.datetime(2023, 3, 1)
D_OLD = dt.date(2023, 1, 1)
D_NEW = dt.date(2024, 1, 1)


def _zone(spark) -> Tables:
    entity = [
        ("E1", "B", NEW, False),
        ("E2", "B", NEW, False),
        ("E3", "B", NEW, False),
        ("E4", "B", NEW, False),
        ("E5", "B", NEW, False),
        ("E6", "B", OLD, False),
        ("E7", "B", OLD, False),
        ("E8", "P", NEW, False),
        ("E9", "B", NEW, None),
    ]
    party = [(i, f"E{i}", 3) for i in range(1, 10)] + [(100, "SP1", 4), (101, "ZZ9", 3)]
    ident = [(f"E{i}", "COREG", f"R{i}", False) for i in (1, 2, 3, 5, 6, 7, 8, 9)] + [("E4", "COREG", "R4", True)]
    attr = [
        ("E1", "CM-VATRN", D_NEW, "~", None, None, OLD, False),
        ("E1", "CM-NOEMP", D_NEW, " 12 ", None, None, OLD, False),
        ("E1", "CM-EPMTY", D_NEW, None, "LTD", None, OLD, False),
        ("E2", "CM-VATRN", D_NEW, "GB-new", None, None, OLD, True),
        ("E2", "CM-VATRN", D_OLD, "GB-old", None, None, OLD, False),
        ("E3", "CM-VATRN", D_NEW, "GB3", None, None, OLD, False),
        ("E3", "CM-VATRN", D_NEW, "GB3", None, None, OLD, True),
        ("E4", "CM-VATRN", D_NEW, "GB4", None, None, OLD, False),
        ("E5", "CM-NOEMP", D_NEW, "many", None, None, OLD, False),
        ("E5", "CM-EPMTY", D_NEW, None, "XYZ", None, OLD, False),
        ("E6", "CM-VATRN", D_NEW, "-1", None, None, NEW, False),
        ("E7", "CM-VATRN", D_NEW, "GB7", None, None, OLD, False),
    ]
    names = [("E1", "PRIM", "Alpha Ltd", False), ("E1", "DBA", "Alpha", False), ("E4", "PRIM", "Delta", False)]
    cases = [(7001, "E1", "CM-INSOLVNCY", False, "CM-INSDT", 1, "2021-02-30", False),
             (7001, "E1", "CM-INSOLVNCY", False, "CM-INSDT", 2, "2022-05-01", False),
             (7002, "E1", "CM-INSOLVNCY", False, "CM-INSDT", 1, "2020-01-01", False)]
    ref = [("CM-DATAC|SP1", "Provider One", NEW, False), ("CM-DATAC|ZZ9", "Reserved", NEW, False)]
    xref = [("OrganisationTypeCode", "STAGING", "LTD", "T-LTD")]
    frames = {
        "entity": entity, "party": party, "entity_identifier": ident, "entity_attribute": attr,
        "entity_name": names, "case_attribute": cases, "ref_data": ref, "code_xref": xref,
    }
    return Tables(spark, "unused", {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})


def test_golden_change_set(spark):
    t = _zone(spark)
    rows = {r.party_key: r for r in R.organisation_change_set(t).collect()}
    # Marker-looking strings are data; values are trimmed; the type code is translated.
    assert (rows[1].vat_op, rows[1].vat_number) == ("set", "~")
    assert (rows[1].employees_op, rows[1].employees) == ("set", 12)
    assert (rows[1].type_op, rows[1].type_code) == ("set", "T-LTD")
    assert (rows[1].name, rows[1].trading_name) == ("Alpha Ltd", "Alpha")
    # The latest sequence of each case counts; an impossible date gives no date.
    assert rows[1].liquidation_date == dt.datetime(2022, 5, 1)
    # A deleted newest version exposes the live one before it.
    assert (rows[2].vat_op, rows[2].vat_number) == ("set", "GB-old")
    # A live and a deleted row on the newest date clear the value.
    assert (rows[3].vat_op, rows[3].vat_number) == ("clear", None)
    # Without a live registration the attributes and names are written as NULL.
    assert (rows[4].registration_number, rows[4].name, rows[4].vat_op) == (None, None, None)
    # A value that is not an integer becomes NULL; an unmapped type code becomes NULL.
    assert (rows[5].employees_op, rows[5].employees, rows[5].type_op, rows[5].type_code) == ("set", None, "set", None)
    # An attribute change alone selects a business; "-1" is data, not a keep marker.
    assert (rows[6].vat_op, rows[6].vat_number) == ("set", "-1")
    # Nothing changed since the last run; persons and NULL-flag entities are never selected.
    assert 7 not in rows and 8 not in rows and 9 not in rows
    # Providers outside the reserved range resolve in any allowed system and fill only the name.
    assert rows[100].origin == "provider" and rows[100].name == "Provider One" and rows[100].vat_op is None
    assert 101 not in rows
    assert all(r.source_system == 3 for r in rows.values())

    rejected = {(r.party_key, r.column_name, r.raw_value) for r in R.rejected_values(t).collect()}
    assert (5, "employees", "many") in rejected


def _shuffled(t: Tables, seed: int) -> Tables:
    names = ["entity", "party", "entity_identifier", "entity_attribute", "entity_name",
             "case_attribute", "ref_data", "code_xref", "organisation"]
    return t.with_tables(**{
        n: t[n].withColumn("_r", F.rand(seed)).repartition(7, "_r").sortWithinPartitions("_r").drop("_r")
        for n in names
    })


def test_refresh_properties(spark):
    t = Tables(spark, str(data_dir() / "sf0.001"))
    target = t["organisation"]
    out = R.refreshed_organisation(t)
    assert out.count() == target.count()
    keys = ["party_key", "source_system"]
    assert sorted(out.select(keys).collect()) == sorted(target.select(keys).collect())
    # Rows without a change are returned unchanged.
    unchanged = out.where(~F.col("_matched")).drop("_matched")
    assert unchanged.exceptAll(target).count() == 0
    # Independent of input order and partitioning.
    snapshot = out.drop("_matched")
    assert sorted(R.refreshed_organisation(_shuffled(t, 3)).drop("_matched").collect()) == sorted(snapshot.collect())
    # Applying the same run again to its own output changes nothing.
    again = R.refreshed_organisation(t, target=snapshot).drop("_matched")
    assert sorted(again.collect()) == sorted(snapshot.collect())


def test_catch_up_resumes_from_committed_runs(spark, scratch_dir):
    from conformer import queries as Q
    from conformer.sources.versioned import VersionedTable

    tables_dir = str(data_dir() / "sf0.001")
    first = Q.refresh_catch_up(spark, tables_dir, state_dir=scratch_dir)
    log = VersionedTable(spark, f"{scratch_dir}/organisation")
    committed = log.commits()
    assert len(committed) == 6
    assert [c.mark for c in committed] == [dt.datetime(2024, m, 1) for m in range(8, 13)] + [dt.datetime(2025, 1, 1)]
    # A finished replay is not returned in place of a new one.
    again = Q.refresh_catch_up(spark, tables_dir, state_dir=scratch_dir)
    assert len(log.commits()) == 12
    assert sorted(again.collect()) == sorted(first.collect())


def test_catch_up_resumes_only_the_same_unfinished_replay(spark, scratch_dir, monkeypatch):
    import shutil

    from conformer import queries as Q
    from conformer.sources.versioned import VersionedTable

    tables_dir = f"{scratch_dir}/tables"
    shutil.copytree(data_dir() / "sf0.001", tables_dir, copy_function=shutil.copyfile)
    marks = tuple(dt.datetime(2024, m, 1) for m in (7, 9, 11, 12))
    log = VersionedTable(spark, f"{scratch_dir}/state/organisation")
    run = lambda **more: Q.refresh_catch_up(spark, tables_dir, f"{scratch_dir}/state", marks, **more)
    real, calls = R.refreshed_organisation, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(R, "refreshed_organisation", stopping)
    with pytest.raises(RuntimeError):
        run()
    assert len(log.commits()) == 2
    run()
    assert len(log.commits()) == 3 and len(calls) == 4
    # Another task and a changed table each start from the first run.
    stamped = run(task="second")
    assert len(log.commits()) == 6
    assert {r[0] for r in stamped.select("modified_by").distinct().collect()} >= {"second"}
    path = f"{tables_dir}/organisation.parquet"
    pq.write_table(pq.read_table(path).slice(0, 100), path)
    spark.catalog.refreshByPath(tables_dir)
    assert run().count() == 100


def test_snapshot_history_matches_brute_force(spark, scratch_dir):
    from conformer import queries as Q
    from conformer.plans.history import KEYS, VALUE_COLUMNS
    from conformer.plans.refresh import CATCH_UP_MARKS, catch_up_versions

    tables_dir = str(data_dir() / "odd")
    got = Q.snapshot_history(spark, tables_dir, state_dir=scratch_dir).collect()
    # Brute force over the collected versions: one interval per run of equal values per key.
    versions = [(CATCH_UP_MARKS[0], Tables(spark, tables_dir)["organisation"])]
    versions += [(m, spark.read.parquet(p)) for m, p in catch_up_versions(spark, tables_dir, state_dir=scratch_dir)]
    per_key: dict[tuple, list] = {}
    for mark, df in versions:
        for r in df.collect():
            per_key.setdefault(tuple(r[k] for k in KEYS), []).append((mark, tuple(r[c] for c in VALUE_COLUMNS)))
    expected = []
    for key, seq in per_key.items():
        seq.sort(key=lambda x: x[0])
        starts = [i for i, (m, v) in enumerate(seq) if i == 0 or v != seq[i - 1][1]]
        for j, i in enumerate(starts):
            end = seq[starts[j + 1]][0] if j + 1 < len(starts) else None
            expected.append((*key, seq[i][0], end, *seq[i][1]))
    assert Counter(tuple(r) for r in got) == Counter(expected)
    assert any(r.valid_to is not None for r in got)
