"""Input checks, profiles and run audits against their reference SQL, at two scales and on the odd-rows tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conformer import queries as Q
from conformer.plans import duplicates_sql as DS
from conformer.plans import quality_sql as S
from conformer.plans import refresh_sql as RS
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_for

ZONES = ["sf0.001", "sf0.01", "odd"]

CASES = {
    "unmatched_changes": (Q.unmatched_changes, RS.UNMATCHED_CHANGES),
    "refresh_run_summary": (Q.refresh_run_summary, RS.REFRESH_RUN_SUMMARY),
    "refresh_column_changes": (Q.refresh_column_changes, RS.REFRESH_COLUMN_CHANGES),
    "party_registry_conflicts": (Q.party_registry_conflicts, S.PARTY_REGISTRY_CONFLICTS),
    "registry_orphans": (Q.registry_orphans, S.REGISTRY_ORPHANS),
    "target_without_registry": (Q.target_without_registry, S.TARGET_WITHOUT_REGISTRY),
    "organisations_deleted_at_source": (Q.organisations_deleted_at_source, S.ORGANISATIONS_DELETED_AT_SOURCE),
    "crosswalk_conflicts": (Q.crosswalk_conflicts, S.CROSSWALK_CONFLICTS),
    "unregistered_businesses": (Q.unregistered_businesses, S.UNREGISTERED_BUSINESSES),
    "duplicate_businesses": (Q.duplicate_businesses, DS.DUPLICATE_BUSINESSES),
    "unresolved_providers": (Q.unresolved_providers, S.UNRESOLVED_PROVIDERS),
    "businesses_without_registration": (Q.businesses_without_registration, S.BUSINESSES_WITHOUT_REGISTRATION),
    "future_effective_attributes": (Q.future_effective_attributes, S.FUTURE_EFFECTIVE_ATTRIBUTES),
    "multiple_registration_numbers": (Q.multiple_registration_numbers, S.MULTIPLE_REGISTRATION_NUMBERS),
    "multiple_insolvency_cases": (Q.multiple_insolvency_cases, S.MULTIPLE_INSOLVENCY_CASES),
    "unmapped_type_codes": (Q.unmapped_type_codes, S.UNMAPPED_TYPE_CODES),
    "deleted_latest_versions": (Q.deleted_latest_versions, S.DELETED_LATEST_VERSIONS),
    "attribute_type_profile": (Q.attribute_type_profile, S.ATTRIBUTE_TYPE_PROFILE),
    "staging_change_volume": (Q.staging_change_volume, S.STAGING_CHANGE_VOLUME),
    "staging_duplicate_rows": (Q.staging_duplicate_rows, S.STAGING_DUPLICATE_ROWS),
    "staging_quality_report": (Q.staging_quality_report, S.STAGING_QUALITY_REPORT),
    "provider_role_matrix": (Q.provider_role_matrix, S.PROVIDER_ROLE_MATRIX),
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


def test_profile_counts_exact_and_estimates_within_bound(spark, zone):
    tables_dir, con = zone
    got = {(r.table_name, r.column_name): r for r in Q.staging_profile_approx(spark, tables_dir).collect()}
    assert got
    for (table, column), r in got.items():
        rows, nulls, exact = con.execute(
            f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM {table}'
        ).fetchone()
        assert (r.rows, r.nulls) == (rows, nulls), (table, column)
        assert abs(r.approx_distinct - exact) <= 0.05 * exact, (table, column, r.approx_distinct, exact)


def test_run_summary_has_every_measure(spark):
    df = Q.refresh_run_summary(spark, str(data_dir() / "sf0.001"))
    assert df.count() == 17
    assert df.where(F.col("value").isNull()).count() == 0
