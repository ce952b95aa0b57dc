"""Refresh outputs against their reference SQL, at two scales and on the odd-rows tables."""

from __future__ import annotations

import pytest

from conformer import queries as Q
from conformer.plans import refresh_sql as S
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_for

ZONES = ["sf0.001", "sf0.01", "odd"]

CASES = {
    "provider_keys": (Q.provider_keys, S.PROVIDER_KEYS),
    "distinct_providers": (Q.distinct_providers, S.DISTINCT_PROVIDERS),
    "provider_changes": (Q.provider_changes, S.PROVIDER_CHANGES),
    "live_registration_numbers": (Q.live_registration_numbers, S.LIVE_REGISTRATION_NUMBERS),
    "business_party_keys": (Q.business_party_keys, S.BUSINESS_PARTY_KEYS),
    "latest_effective_attributes": (Q.latest_effective_attributes, S.LATEST_EFFECTIVE_ATTRIBUTES),
    "attribute_pivot": (Q.attribute_pivot, S.ATTRIBUTE_PIVOT),
    "name_pivot": (Q.name_pivot, S.NAME_PIVOT),
    "type_code_translation": (Q.type_code_translation, S.TYPE_CODE_TRANSLATION),
    "latest_case_sequence": (Q.latest_case_sequence, S.LATEST_CASE_SEQUENCE),
    "insolvency_dates": (Q.insolvency_dates, S.INSOLVENCY_DATES),
    "business_changes": (Q.business_changes, S.BUSINESS_CHANGES),
    "rejected_values": (Q.rejected_values, S.REJECTED_VALUES),
    "changed_businesses": (Q.changed_businesses, S.CHANGED_BUSINESSES),
    "organisation_change_set": (Q.organisation_change_set, S.ORGANISATION_CHANGE_SET),
    "organisation_refresh": (Q.organisation_refresh, S.ORGANISATION_REFRESH),
    "business_history": (Q.business_history, S.BUSINESS_HISTORY),
    "refresh_catch_up": (Q.refresh_catch_up, S.REFRESH_CATCH_UP),
    "snapshot_diff": (Q.snapshot_diff, S.SNAPSHOT_DIFF),
    "provider_description_conflicts": (Q.provider_description_conflicts, S.PROVIDER_DESCRIPTION_CONFLICTS),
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
