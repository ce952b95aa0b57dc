"""Entry points that compute each output over the tables of one zone folder.

Every function takes a SparkSession and the folder holding the zone's tables and returns a lazy
DataFrame (jobs that must write, such as the refresh, write first and return what they wrote).
Run values default to the standard run window; pass others as keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from conformer.plans import duplicates as _duplicates
from conformer.plans import history as _history
from conformer.plans import quality as _quality
from conformer.plans import refresh as _refresh
from conformer.plans import registration as _registration
from conformer.plans import reports as _reports
from conformer.plans import timeline as _timeline
from conformer.plans.refresh import DEFAULT_RUN_TS, DEFAULT_SINCE, DEFAULT_TASK, RefreshParams
from conformer.plans.reports import ReportParams
from conformer.sources.catalog import CatalogQuery
from conformer.sources.tables import Tables


def _p(since: dt.datetime = DEFAULT_SINCE, run_ts: dt.datetime = DEFAULT_RUN_TS, task: str = DEFAULT_TASK) -> RefreshParams:
    return RefreshParams(since=since, run_ts=run_ts, task=task)


# --- refresh -----------------------------------------------------------------------------------


def organisation_refresh(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE,
                         run_ts: dt.datetime = DEFAULT_RUN_TS, task: str = DEFAULT_TASK,
                         state_dir: str | None = None) -> DataFrame:
    """The organisation table patched with all changes since ``since``, as a written snapshot."""
    return _refresh.organisation_refresh(spark, tables_dir, since, run_ts, task, state_dir)


def party_registration(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """New registry keys for live businesses and data-role providers that have none."""
    return _registration.party_registration(spark, tables_dir, state_dir)


def organisation_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      task: str = "load", state_dir: str | None = None) -> DataFrame:
    """The organisation table with a row added for every registered record that had none."""
    return _registration.organisation_load(spark, tables_dir, run_ts, task, state_dir)


def business_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated values of every business's VAT number, employee count, type and SIC code."""
    return _history.business_history(Tables(spark, tables_dir))


def refresh_catch_up(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                     marks: tuple[dt.datetime, ...] = _refresh.CATCH_UP_MARKS, task: str = DEFAULT_TASK) -> DataFrame:
    """Final snapshot after replaying missed runs, by default monthly from July 2024 to January 2025."""
    return _refresh.refresh_catch_up(spark, tables_dir, marks, task, state_dir)


def snapshot_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Validity intervals of every organisation row across the replayed monthly runs."""
    from conformer.plans.history import snapshot_history as history

    return history(spark, tables_dir, state_dir=state_dir)


def snapshot_diff(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Values that differ between the organisation table and the snapshot after the replayed runs."""
    from conformer.plans.history import catch_up_diff

    return catch_up_diff(spark, tables_dir, state_dir=state_dir)


def business_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Change rows of live businesses whose entity or latest attributes changed."""
    return _refresh.business_changes(Tables(spark, tables_dir), _p(since))


def provider_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Change rows of service providers in the data roles whose live rows changed."""
    return _refresh.provider_changes(Tables(spark, tables_dir), _p(since))


def organisation_change_set(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """One change per registry key, ready to apply to the organisation table."""
    return _refresh.organisation_change_set(Tables(spark, tables_dir), _p(since))


def rejected_values(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Staging values the refresh would set but cannot convert."""
    return _refresh.rejected_values(Tables(spark, tables_dir), _p(since))


def changed_businesses(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Live businesses the refresh selects, with the reason."""
    return _refresh.changed_businesses(Tables(spark, tables_dir), _p(since))


def latest_effective_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on the newest live effective date of each entity's pivoted attribute type."""
    return _refresh.latest_effective_attributes(Tables(spark, tables_dir))


def attribute_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set/clear/keep state and value of the four pivoted attributes per entity."""
    return _refresh.attribute_pivot(Tables(spark, tables_dir))


def name_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest live legal and trading name per entity."""
    return _refresh.name_pivot(Tables(spark, tables_dir))


def live_registration_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live registration numbers per entity with their row counts."""
    return _refresh.live_registration_numbers(Tables(spark, tables_dir))


def business_party_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry keys of live businesses in the allowed source systems."""
    return _refresh.business_party_keys(Tables(spark, tables_dir))


def type_code_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Translated organisation type code of entities whose type attribute is set."""
    return _refresh.type_code_translation(Tables(spark, tables_dir))


def insolvency_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest insolvency date per entity over its live insolvency cases."""
    return _refresh.insolvency_dates(Tables(spark, tables_dir)).select(
        "entity_id", "liquidation_date", "cases"
    )


def latest_case_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at the highest live sequence number of each case attribute."""
    return _refresh.latest_case_sequence(Tables(spark, tables_dir))


def provider_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference-data field codes split into role and provider id."""
    return _refresh.provider_keys(Tables(spark, tables_dir))


def distinct_providers(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Distinct changed, live providers in the data roles."""
    return _refresh.distinct_providers(Tables(spark, tables_dir), _p(since))


def provider_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers with several live descriptions, and the one kept."""
    return _refresh.provider_description_conflicts(Tables(spark, tables_dir))


def unmatched_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Change rows that find no target row, for data stewards."""
    return _refresh.unmatched_changes(Tables(spark, tables_dir), _p(since))


def refresh_run_summary(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE,
                        run_ts: dt.datetime = DEFAULT_RUN_TS, task: str = DEFAULT_TASK) -> DataFrame:
    """Counts of one refresh run as (measure, value) rows."""
    return _refresh.refresh_run_summary(Tables(spark, tables_dir), _p(since, run_ts, task))


def refresh_column_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE,
                           run_ts: dt.datetime = DEFAULT_RUN_TS, task: str = DEFAULT_TASK) -> DataFrame:
    """Each column value a refresh changes, with old and new value as text."""
    return _refresh.refresh_column_changes(Tables(spark, tables_dir), _p(since, run_ts, task))


# --- input checks and profiles -----------------------------------------------------------------


def party_registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural ids registered more than once."""
    return _quality.party_registry_conflicts(Tables(spark, tables_dir))


def registry_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose natural id matches no entity and no provider."""
    return _quality.registry_orphans(Tables(spark, tables_dir))


def target_without_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisation rows whose party key is not in the registry."""
    return _quality.target_without_registry(Tables(spark, tables_dir))


def organisations_deleted_at_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisation rows whose source record was deleted."""
    return _quality.organisations_deleted_at_source(Tables(spark, tables_dir))


def crosswalk_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk codes with several targets."""
    return _quality.crosswalk_conflicts(Tables(spark, tables_dir))


def unregistered_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live businesses no refresh can reach for lack of a registry key."""
    return _quality.unregistered_businesses(Tables(spark, tables_dir))


def duplicate_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of live businesses that share a registration, VAT or DUNS number, directly or through others."""
    return _duplicates.duplicate_businesses(Tables(spark, tables_dir))


def unresolved_providers(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Changed providers without a registry key in an allowed system."""
    return _quality.unresolved_providers(Tables(spark, tables_dir), _p(since))


def businesses_without_registration(spark: SparkSession, tables_dir: str,
                                    since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Changed live businesses without a live registration number."""
    return _quality.businesses_without_registration(Tables(spark, tables_dir), _p(since))


def future_effective_attributes(spark: SparkSession, tables_dir: str,
                                run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Latest attribute versions dated after the run date."""
    return _quality.future_effective_attributes(Tables(spark, tables_dir), _p(run_ts=run_ts))


def multiple_registration_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live businesses with several live registration numbers."""
    return _quality.multiple_registration_numbers(Tables(spark, tables_dir))


def multiple_insolvency_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities with several live insolvency cases."""
    return _quality.multiple_insolvency_cases(Tables(spark, tables_dir))


def unmapped_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set organisation type codes without a translation."""
    return _quality.unmapped_type_codes(Tables(spark, tables_dir))


def deleted_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute types whose newest version is deleted."""
    return _quality.deleted_latest_versions(Tables(spark, tables_dir))


def attribute_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts by flag and value state per attribute type."""
    return _quality.attribute_type_profile(Tables(spark, tables_dir))


def staging_change_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily changed rows per staging table."""
    return _quality.staging_change_volume(Tables(spark, tables_dir))


def staging_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats per staging extract."""
    return _quality.staging_duplicate_rows(Tables(spark, tables_dir))


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each refresh expectation, per staging table."""
    return _quality.staging_quality_report(Tables(spark, tables_dir))


def provider_role_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, live and deleted rows and descriptions per provider id and role."""
    return _quality.provider_role_matrix(Tables(spark, tables_dir))


def staging_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row and NULL counts and sketched distinct counts per staging column."""
    return _quality.staging_profile_approx(Tables(spark, tables_dir))


# --- reports -----------------------------------------------------------------------------------


def _r(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def status_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-change history rows of mappings with parsed status and node."""
    return _reports.status_change_history(_r(spark, tables_dir))


def valid_workflow_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflow status rows whose stage and workflow are defined."""
    return _reports.valid_workflow_objects(_r(spark, tables_dir))


def invalid_workflow_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflow status rows pointing to an undefined stage or workflow."""
    return _reports.invalid_workflow_positions(_r(spark, tables_dir))


def latest_status_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status change of every object."""
    return _reports.latest_status_change(_r(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of node-to-status transitions."""
    return _reports.status_transition_counts(_r(spark, tables_dir))


def malformed_history_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-change rows whose payload yields no status."""
    return _reports.malformed_history_payloads(_r(spark, tables_dir))


def history_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows recorded out of time order."""
    return _reports.history_late_rows(_r(spark, tables_dir))


def workflow_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current workflow state of each mapping in a defined workflow."""
    return _reports.workflow_state(_r(spark, tables_dir))


def mapping_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of mappings per workflow state."""
    return _reports.mapping_state_summary(_r(spark, tables_dir))


def mapping_state_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mappings without workflow state, with the reason."""
    return _reports.mapping_state_gaps(_r(spark, tables_dir))


def report_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five user-defined header fields per mapping."""
    return _reports.report_header(_r(spark, tables_dir))


def mapping_header_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mappings delivered more than once with differing fields."""
    return _reports.mapping_header_conflicts(_r(spark, tables_dir))


def report_parameters(spark: SparkSession, tables_dir: str, values: ReportParams = ReportParams()) -> DataFrame:
    """Merged report parameters per mapping; ``values`` holds the fixed ones."""
    return _reports.report_parameters(_r(spark, tables_dir), values)


def report_bundle(spark: SparkSession, tables_dir: str, values: ReportParams = ReportParams()) -> DataFrame:
    """One record per mapping with parameters and datasets."""
    return _reports.report_bundle(_r(spark, tables_dir), values)


def mapping_report_for_id(spark: SparkSession, tables_dir: str, map_id: int = 1) -> DataFrame:
    """Report record of a single mapping id; filters reach every scan."""
    return _reports.report_bundle(_r(spark, tables_dir), only_map_id=map_id)


def bundle_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset sizes per mapping, to plan large report records."""
    return _reports.bundle_sizes(_r(spark, tables_dir))


def workflow_state_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals during which each mapping held each workflow status."""
    return _timeline.workflow_state_timeline(_r(spark, tables_dir))


def report_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Every mapping's report as it stood at a past moment, later header edits undone."""
    return _timeline.report_as_of(_r(spark, tables_dir), as_of)


def report_dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset sizes of the current reports against the previous export."""
    return _timeline.report_dataset_drift(_r(spark, tables_dir))


# --- streaming ---------------------------------------------------------------------------------


def organisation_refresh_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The change set kept current from the staging tables read as streams (processes what has arrived)."""
    from conformer.streaming.refresh import run_organisation_refresh_stream

    return run_organisation_refresh_stream(spark, tables_dir, state_dir=state_dir)


def workflow_state_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Workflow states kept current from the history read as a stream (processes what has arrived)."""
    from conformer.streaming.workflow import run_workflow_state_stream

    return run_workflow_state_stream(spark, tables_dir, state_dir=state_dir)
