"""Incremental organisation refresh.

Picks up businesses and service providers whose staging rows changed since the last run, builds
one change row per registry key, and applies it to the organisation table as a new snapshot.

The plan is one lazy Spark plan per output.  Every per-entity input (registration numbers, the
attribute and name pivots, the type translation, insolvency dates) is first reduced to one row
per ``entity_id`` and then left-joined to the candidates, so each join sees one row per key on
its right side, the reductions are combined map-side, and all of them share the hash
partitioning on ``entity_id``.  The crosswalk and registry filters are applied before joins, and
the time filters on the provider side reach the parquet scan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.functions.values import (
    date_start,
    split_packed_key,
    strict_date,
    strict_int,
)
from conformer.operators.lookups import surrogate_key_lookup
from conformer.operators.pivots import SET, AttributeSpec, conditional_pivot, latest_tristate_pivot
from conformer.operators.update import keyed_update, new, old, tristate_patch
from conformer.operators.versions import greatest_per_key, latest_effective, latest_sequence
from conformer.sources.scratch import stored
from conformer.sources.tables import STAGING_TABLES, Tables
from conformer.sources.versioned import VersionedTable, job_root

# Business constants of the refresh.
BUSINESS_KIND = "B"
REGISTRATION_ID_TYPE = "COREG"
TRADING_NAME_TYPE = "DBA"
INSOLVENCY_CASE_TYPE = "CM-INSOLVNCY"
INSOLVENCY_DATE_ATTR = "CM-INSDT"
TYPE_CODE_DOMAIN = "OrganisationTypeCode"
# The four pivoted attribute types and the staging column each value is read from.
ATTRIBUTES = (
    AttributeSpec("vat", "CM-VATRN", "free_value"),
    AttributeSpec("employees", "CM-NOEMP", "free_value"),
    AttributeSpec("type", "CM-EPMTY", "coded_value"),
    AttributeSpec("sic", "CM-SIC", "fk_value"),
)
# Service provider roles that feed the organisation table, and the reserved id prefix.
PROVIDER_ROLES = ("CM-DATAC", "CM-DATAA", "CM-MTROP")
RESERVED_PROVIDER_PREFIX = "ZZ"

# The standard run window used when no run marks are given.
DEFAULT_SINCE = dt.datetime(2024, 10, 1)
DEFAULT_RUN_TS = dt.datetime(2025, 1, 2)
DEFAULT_TASK = "refresh"

CHANGE_COLUMNS = (
    "party_key",
    "source_system",
    "origin",
    "registration_number",
    "name",
    "trading_name",
    "vat_op",
    "vat_number",
    "employees_op",
    "employees",
    "type_op",
    "type_code",
    "liquidation_date",
)

# Target columns that every applied change erases.
ERASED_COLUMNS = (
    "founded_date",
    "legal_entity_code",
    "legal_org_code",
    "bill_format_code",
    "annual_consumption",
)


@dataclass(frozen=True)
class RefreshParams:
    """Run values and business rules of one refresh run; without ``since`` every live record counts."""

    since: dt.datetime | None = DEFAULT_SINCE
    run_ts: dt.datetime = DEFAULT_RUN_TS
    task: str = DEFAULT_TASK
    allowed_systems: tuple[int, ...] = (3, 4, 5)
    output_system: int = 3
    xref_system: str = "STAGING"
    self_service: str = "T"
    require_registration: bool = True
    roles: tuple[str, ...] = field(default=PROVIDER_ROLES)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal that does not depend on any time zone setting."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def _changed(modified_on: str, p: RefreshParams) -> Column:
    """Whether a record changed since the last run; a NULL time counts only where every time does."""
    return F.lit(True) if p.since is None else F.coalesce(F.col(modified_on) >= ts_lit(p.since), F.lit(False))


def _live(flag: str = "deleted") -> Column:
    return F.col(flag) == F.lit(False)


# ---------------------------------------------------------------------------------------------
# Business branch


def live_businesses(t: Tables) -> DataFrame:
    """Entities that are businesses (kind exactly 'B') and live (deleted = false)."""
    return t["entity"].where((F.col("kind") == F.lit(BUSINESS_KIND)) & _live())


def _keyed_businesses(t: Tables, p: RefreshParams) -> DataFrame:
    ent = live_businesses(t).select("entity_id", F.col("modified_on").alias("entity_modified_on"))
    return surrogate_key_lookup(ent, t["party"], "entity_id", p.allowed_systems)


def business_party_keys(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Registry keys of live businesses within the allowed source systems."""
    return _keyed_businesses(t, p).select("entity_id", "party_key", "source_system")


def live_registration_numbers(t: Tables) -> DataFrame:
    """Live COREG ids per entity as stored, with the number of rows carrying each."""
    ids = t["entity_identifier"].where(
        (F.col("id_type") == F.lit(REGISTRATION_ID_TYPE)) & _live()
    )
    return ids.groupBy("entity_id", "id_value").agg(F.count(F.lit(1)).alias("rows"))


def _registration_per_entity(t: Tables) -> DataFrame:
    """One row per entity with a live COREG row: the greatest value (NULL if all are NULL)."""
    ids = t["entity_identifier"].where(
        (F.col("id_type") == F.lit(REGISTRATION_ID_TYPE)) & _live()
    )
    return ids.groupBy("entity_id").agg(F.max("id_value").alias("registration_number"))


def latest_effective_attributes(t: Tables) -> DataFrame:
    """Rows on the newest live effective date of each pivoted (entity, attribute type)."""
    types = [a.attr_type for a in ATTRIBUTES]
    attrs = t["entity_attribute"].where(F.col("attr_type").isin(types))
    return latest_effective(attrs, ["entity_id", "attr_type"], "effective_date")


def attribute_pivot(t: Tables) -> DataFrame:
    """Per entity, the set/clear/keep op and value of each pivoted attribute.

    Equal to ``tristate_pivot`` over ``latest_effective_attributes``, computed as two
    map-side-combined aggregates instead of an aggregate joined back to the largest table.
    """
    return latest_tristate_pivot(t["entity_attribute"], "entity_id", ATTRIBUTES, "effective_date")


def name_pivot(t: Tables) -> DataFrame:
    """Per entity, the greatest live legal name and the greatest live trading name."""
    names = t["entity_name"].where(_live())
    nt = F.col("name_type")
    return conditional_pivot(
        names,
        ["entity_id"],
        {
            "name": (nt.isNotNull() & (nt != F.lit(TRADING_NAME_TYPE)), F.col("name")),
            "trading_name": (nt == F.lit(TRADING_NAME_TYPE), F.col("name")),
        },
    )


def type_crosswalk(t: Tables, p: RefreshParams) -> DataFrame:
    """Organisation type crosswalk of one source system, reduced to one row per source code."""
    xref = t["code_xref"].where(
        (F.col("domain") == F.lit(TYPE_CODE_DOMAIN))
        & (F.col("source_system_name") == F.lit(p.xref_system))
    )
    return xref.groupBy("source_code").agg(
        F.max("target_code").alias("target_code"),
        F.countDistinct("target_code").alias("targets"),
    )


def type_code_translation(t: Tables, p: RefreshParams = RefreshParams(), pivot: DataFrame | None = None) -> DataFrame:
    """Translated type code of every entity whose latest type attribute is set."""
    pivot = pivot if pivot is not None else attribute_pivot(t)
    codes = pivot.where(F.col("type_op") == F.lit(SET)).select(
        "entity_id", F.col("type_value").alias("source_code")
    )
    # The crosswalk is a fixed list of codes (tens of rows at any data size), so it is broadcast
    # and the per-entity side is never shuffled for this lookup.
    joined = codes.join(F.broadcast(type_crosswalk(t, p)), on="source_code", how="left")
    return joined.select(
        "entity_id",
        "source_code",
        "target_code",
        F.coalesce(F.col("targets"), F.lit(0)).cast("bigint").alias("targets"),
    )


def latest_case_sequence(t: Tables) -> DataFrame:
    """Live rows at the highest live sequence number of each (case, attribute type)."""
    return latest_sequence(t["case_attribute"], ["case_id", "attr_type"], "seq")


def _live_insolvency_cases(t: Tables) -> DataFrame:
    ca = t["case_attribute"]
    return (
        ca.where((F.col("case_type") == F.lit(INSOLVENCY_CASE_TYPE)) & _live("case_deleted"))
        .select("entity_id", "case_id")
        .distinct()
    )


def insolvency_date_rows(t: Tables) -> DataFrame:
    """Current insolvency date rows of every live insolvency case, with the parsed date."""
    dates = (
        latest_case_sequence(t)
        .where(F.col("attr_type") == F.lit(INSOLVENCY_DATE_ATTR))
        .select("case_id", "free_value")
    )
    return _live_insolvency_cases(t).join(dates, on="case_id", how="left").select(
        "entity_id",
        "case_id",
        "free_value",
        date_start(strict_date("free_value")).alias("parsed_date"),
    )


def _case_insolvency_dates(t: Tables) -> DataFrame:
    """Per case: the greatest parsed date among its live insolvency-date rows at the highest
    live sequence number.  Two combined aggregates, so the case rows are never joined back."""
    rows = t["case_attribute"].where(
        (F.col("attr_type") == F.lit(INSOLVENCY_DATE_ATTR))
        & (F.col("deleted") == F.lit(False))
        & F.col("seq").isNotNull()
    )
    per_seq = rows.groupBy("case_id", "seq").agg(
        F.max(date_start(strict_date("free_value"))).alias("_date")
    )
    best = per_seq.groupBy("case_id").agg(F.max(F.struct("seq", "_date")).alias("_best"))
    return best.select("case_id", F.col("_best._date").alias("parsed_date"))


def insolvency_dates(t: Tables) -> DataFrame:
    """Per entity with a live insolvency case: the latest parsed date and the number of cases."""
    cases = _live_insolvency_cases(t).join(_case_insolvency_dates(t), "case_id", "left")
    return cases.groupBy("entity_id").agg(
        F.max("parsed_date").alias("liquidation_date"),
        F.countDistinct("case_id").alias("cases"),
    )


def _business_rows(t: Tables, p: RefreshParams) -> DataFrame:
    """Candidate businesses selected by the run, with every field of their change row.

    Attributes and names are attached only through a live registration row (unless
    ``require_registration`` is off), so a business without one has them written as NULL and
    its attribute changes do not select it.
    """
    keys = _keyed_businesses(t, p)
    reg = _registration_per_entity(t).withColumn("_has_reg", F.lit(True))
    pivot = attribute_pivot(t)
    names = name_pivot(t)
    types = type_code_translation(t, p, pivot).select("entity_id", "target_code")
    liq = insolvency_dates(t).select("entity_id", "liquidation_date")

    rows = (
        keys.join(reg, "entity_id", "left")
        .join(pivot, "entity_id", "left")
        .join(names, "entity_id", "left")
        .join(types, "entity_id", "left")
        .join(liq, "entity_id", "left")
    )
    gate = F.col("_has_reg").isNotNull() if p.require_registration else F.lit(True)

    def gated(c: Column) -> Column:
        return F.when(gate, c)

    changed = _changed("entity_modified_on", p) | (gate & _changed("latest_modified_on", p))
    employees_raw = gated(F.when(F.col("employees_op") == F.lit(SET), F.col("employees_value")))
    return rows.where(changed).select(
        "party_key",
        "entity_id",
        F.lit(p.output_system).cast("int").alias("source_system"),
        gated(F.col("registration_number")).alias("registration_number"),
        gated(F.col("name")).alias("name"),
        gated(F.col("trading_name")).alias("trading_name"),
        gated(F.col("vat_op")).alias("vat_op"),
        gated(F.col("vat_value")).alias("vat_number"),
        gated(F.col("employees_op")).alias("employees_op"),
        strict_int(employees_raw).alias("employees"),
        gated(F.col("type_op")).alias("type_op"),
        gated(F.when(F.col("type_op") == F.lit(SET), F.col("target_code"))).alias("type_code"),
        F.col("liquidation_date"),
        employees_raw.alias("_employees_raw"),
        F.greatest("entity_modified_on", gated(F.col("latest_modified_on"))).alias("_changed_on"),
    )


def business_changes(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Change rows of the live businesses selected by the run, one per registry key."""
    return _business_rows(t, p).drop("_employees_raw", "_changed_on")


def changed_businesses(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Live businesses the run selects, with whether the entity or its attributes changed."""
    ent = live_businesses(t).join(
        business_party_keys(t, p).select("entity_id").distinct(), "entity_id", "left_semi"
    )
    reg = _registration_per_entity(t).select("entity_id", F.lit(True).alias("_has_reg"))
    pivot = attribute_pivot(t).select("entity_id", "latest_modified_on")
    rows = ent.join(reg, "entity_id", "left").join(pivot, "entity_id", "left")
    entity_changed = _changed("modified_on", p)
    gate = F.col("_has_reg").isNotNull() if p.require_registration else F.lit(True)
    attribute_changed = gate & _changed("latest_modified_on", p)
    return rows.select(
        "entity_id",
        entity_changed.alias("entity_changed"),
        attribute_changed.alias("attribute_changed"),
    ).where(F.col("entity_changed") | F.col("attribute_changed"))


def business_rows(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Change rows of the selected businesses plus the raw employee text and their latest change, for reuse."""
    return _business_rows(t, p)


def rejected_values(
    t: Tables, p: RefreshParams = RefreshParams(), rows: DataFrame | None = None
) -> DataFrame:
    """Values the run would set but cannot convert; they become NULL and do not fail the run.

    ``rows`` may hold this run's ``business_rows`` already computed.
    """
    rows = rows if rows is not None else _business_rows(t, p)
    employees = rows.where(
        F.col("_employees_raw").isNotNull() & F.col("employees").isNull()
    ).select(
        "party_key",
        "entity_id",
        F.lit("employees").alias("column_name"),
        F.col("_employees_raw").alias("raw_value"),
    )
    bad_dates = insolvency_date_rows(t).where(
        F.col("free_value").isNotNull() & F.col("parsed_date").isNull()
    )
    dates = rows.select("party_key", "entity_id").join(bad_dates, "entity_id", "inner").select(
        "party_key",
        "entity_id",
        F.lit("liquidation_date").alias("column_name"),
        F.col("free_value").alias("raw_value"),
    )
    return employees.unionByName(dates).distinct()


# ---------------------------------------------------------------------------------------------
# Provider branch


def provider_keys(t: Tables) -> DataFrame:
    """Every reference-data row with its field code split into role and provider id."""
    rd = t["ref_data"]
    role, provider_id = split_packed_key("field_code", "|")
    return rd.select(
        "field_code",
        role.alias("role"),
        provider_id.alias("provider_id"),
        "description",
        "modified_on",
        "deleted",
    )


def data_role_providers(t: Tables, p: RefreshParams) -> DataFrame:
    return provider_keys(t).where(
        F.col("role").isin(list(p.roles))
        & ~F.col("provider_id").startswith(RESERVED_PROVIDER_PREFIX)
        & _live()
    )


def distinct_providers(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Distinct changed, live providers in the data roles, with their descriptions."""
    rows = data_role_providers(t, p).where(_changed("modified_on", p))
    return rows.groupBy("provider_id", "description").agg(
        F.countDistinct("role").alias("roles")
    )


def provider_changes(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Change rows of changed providers: registry key and name only."""
    prov = distinct_providers(t, p).select("provider_id", "description")
    keyed = surrogate_key_lookup(prov, t["party"], "provider_id", p.allowed_systems)
    return keyed.select(
        "party_key",
        "provider_id",
        F.lit(p.output_system).cast("int").alias("source_system"),
        F.col("description").alias("name"),
    ).distinct()


def provider_description_conflicts(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Providers with several distinct live descriptions, and the one the change set keeps."""
    rows = data_role_providers(t, p).where(F.col("description").isNotNull())
    return (
        rows.groupBy("provider_id")
        .agg(
            F.countDistinct("description").alias("descriptions"),
            F.max("description").alias("chosen"),
        )
        .where(F.col("descriptions") >= 2)
    )


# ---------------------------------------------------------------------------------------------
# Change set and target update


def organisation_change_set(
    t: Tables, p: RefreshParams = RefreshParams(), rows: DataFrame | None = None
) -> DataFrame:
    """Business and provider changes, one per registry key by a fixed preference.

    Business rows win over provider rows, then the greater liquidation date, registration
    number, name and type code (NULL lowest).  Ties among the rest are broken by the remaining
    columns, so the pick never depends on input order.
    """
    biz = (rows if rows is not None else business_changes(t, p)).withColumn("origin", F.lit("business"))
    prov = provider_changes(t, p).withColumn("origin", F.lit("provider"))
    return _one_per_key(biz.select(*CHANGE_COLUMNS).unionByName(prov.drop("provider_id"), allowMissingColumns=True))


def _one_per_key(rows: DataFrame) -> DataFrame:
    """One of the change rows of each registry key, by the fixed preference.

    Exact repeats need no separate distinct: the pick keeps one whole row per key.
    """
    order = [
        F.col("origin") == F.lit("business"),
        "liquidation_date",
        "registration_number",
        "name",
        "type_code",
    ]
    picked = greatest_per_key(rows, ["party_key"], order)
    return picked.select(*CHANGE_COLUMNS)


def change_candidates(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Every change row that a run could select, whenever its record changed, with that time.

    A run over these candidates takes the rows with ``changed_on`` at or after its last-run time, so
    several runs need only one pass over the staging tables.
    """
    ever = replace(p, since=None)
    biz = _business_rows(t, ever).withColumns({"origin": F.lit("business"), "changed_on": F.col("_changed_on")})
    named = data_role_providers(t, ever).groupBy("provider_id", "description").agg(F.max("modified_on").alias("changed_on"))
    prov = surrogate_key_lookup(named, t["party"], "provider_id", p.allowed_systems).select(
        "party_key",
        F.lit(p.output_system).cast("int").alias("source_system"),
        F.lit("provider").alias("origin"),
        F.col("description").alias("name"),
        "changed_on",
    )
    return biz.select(*CHANGE_COLUMNS, "changed_on").unionByName(prov, allowMissingColumns=True)


def apply_changes(
    target: DataFrame, changes: DataFrame, p: RefreshParams = RefreshParams(), carry: bool = False
) -> DataFrame:
    """The target with every matched row patched; carries a ``_matched`` marker column.

    Matches on (party_key, source_system).  Names, registration and liquidation date are
    overwritten even with NULL, the three-state columns follow their op, the erased columns
    become NULL, and the creation stamps never change.
    """
    assignments = {
        "registration_number": new("registration_number"),
        "name": new("name"),
        "trading_name": new("trading_name"),
        "liquidation_date": new("liquidation_date"),
        "vat_number": tristate_patch(old("vat_number"), new("vat_op"), new("vat_number")),
        "employees": tristate_patch(old("employees"), new("employees_op"), new("employees")),
        "type_code": tristate_patch(old("type_code"), new("type_op"), new("type_code")),
        "self_service": F.lit(p.self_service),
        "modified_by": F.lit(p.task),
        "modified_on": ts_lit(p.run_ts),
    }
    for c in ERASED_COLUMNS:
        assignments[c] = F.lit(None).cast(target.schema[c].dataType)
    return keyed_update(target, changes, ["party_key", "source_system"], assignments, carry)


def refreshed_organisation(
    t: Tables,
    p: RefreshParams = RefreshParams(),
    target: DataFrame | None = None,
    rows: DataFrame | None = None,
    changes: DataFrame | None = None,
) -> DataFrame:
    """The new organisation snapshot as a lazy plan, with the ``_matched`` marker.

    ``rows`` may hold this run's ``business_rows`` already computed, ``changes`` its whole change set.
    """
    target = target if target is not None else t["organisation"]
    return apply_changes(target, changes if changes is not None else organisation_change_set(t, p, rows), p)


# ---------------------------------------------------------------------------------------------
# Audits of one run, computed from the same plan as the snapshot

# Target columns whose changes the column audit lists, in target order.
AUDITED_COLUMNS = (
    "registration_number",
    "name",
    "vat_number",
    "founded_date",
    "legal_entity_code",
    "legal_org_code",
    "liquidation_date",
    "employees",
    "type_code",
    "trading_name",
    "bill_format_code",
    "annual_consumption",
    "self_service",
)


def unmatched_changes(
    t: Tables, p: RefreshParams = RefreshParams(), changes: DataFrame | None = None
) -> DataFrame:
    """Change rows with no target row in the output system, and whether the key is held elsewhere.

    The target is reduced to one row per party key first, so the join sees distinct keys.
    ``changes`` may hold this run's change set already computed.
    """
    org = t["organisation"].groupBy("party_key").agg(
        F.max(F.col("source_system") == F.lit(p.output_system)).alias("_in_output"),
        F.max(F.col("source_system") != F.lit(p.output_system)).alias("_in_other"),
    )
    cs = (changes if changes is not None else organisation_change_set(t, p)).select("party_key", "origin")
    j = cs.join(org, "party_key", "left")
    return j.where(~F.coalesce(F.col("_in_output"), F.lit(False))).select(
        "party_key", "origin", F.coalesce(F.col("_in_other"), F.lit(False)).alias("has_other_system")
    )


def _as_text(c: Column, dtype) -> Column:
    """A target value as audit text: timestamps as yyyy-MM-dd HH:mm:ss, others as Spark casts."""
    if dtype.typeName().startswith("timestamp"):
        return F.substring(c.cast("string"), 1, 19)
    return c.cast("string")


def refresh_column_changes(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Every audited column value a run changes, with old and new value as text."""
    target = t["organisation"]
    rows = apply_changes(target, organisation_change_set(t, p), p, carry=True).where(F.col("_matched"))
    entries = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    _as_text(F.col(f"_old_{c}"), target.schema[c].dataType).alias("old_value"),
                    _as_text(F.col(c), target.schema[c].dataType).alias("new_value"),
                ),
            )
            for c in AUDITED_COLUMNS
        ]
    )
    changed = F.filter(entries, lambda e: e.isNotNull())
    return rows.select("party_key", "source_system", F.inline(changed))


def refresh_run_summary(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Counts of one run as (measure, value) rows; every measure is present, 0 when none.

    The business rows and the change set are written once, and every count reads them from there.
    """
    rows = stored(business_rows(t, p), "business-rows")
    cs = stored(organisation_change_set(t, p, rows), "changes")
    origins = cs.groupBy(F.concat(F.col("origin"), F.lit("_rows")).alias("measure")).agg(
        F.count(F.lit(1)).alias("value")
    )
    applied = apply_changes(t["organisation"], cs, p, carry=True).where(F.col("_matched"))
    op_aggs = [F.count(F.lit(1)).alias("matched_rows")]
    for name in ("vat", "employees", "type"):
        op = F.col(f"_new_{name}_op")
        for state in ("set", "clear", "keep"):
            op_aggs.append(F.count(F.when(op == F.lit(state), F.lit(1))).alias(f"{name}_{state}"))
        op_aggs.append(F.count(F.when(op.isNull(), F.lit(1))).alias(f"{name}_none"))
    measures = ["matched_rows"] + [
        f"{n}_{s}" for n in ("vat", "employees", "type") for s in ("set", "clear", "keep", "none")
    ]
    op_counts = applied.agg(*op_aggs).select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    )
    unmatched = unmatched_changes(t, p, cs).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("unmatched_rows").alias("measure"), "value"
    )
    rejected = rejected_values(t, p, rows).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("rejected_values").alias("measure"), "value"
    )
    found = origins.unionByName(op_counts).unionByName(unmatched).unionByName(rejected)
    names = ["business_rows", "provider_rows", *measures, "unmatched_rows", "rejected_values"]
    every = t.spark.createDataFrame([(m,) for m in names], "measure string")
    return every.join(found, "measure", "left").select(
        "measure", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value")
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a zone folder


def run_refresh(
    spark: SparkSession,
    tables_dir: str,
    p: RefreshParams = RefreshParams(),
    state_dir: str | None = None,
    target: DataFrame | None = None,
    version: str | None = None,
) -> DataFrame:
    """Run one refresh: write the rejected values and the snapshot, then advance the mark.

    The snapshot goes to a new version under ``state_dir`` (by default a folder of this zone in
    the cluster's checkpoint folder), never over the table being read.  The run mark is
    committed with the snapshot, so it advances only once the snapshot is durable; a rerun with
    the same marks computes and commits the same rows again.
    """
    t = Tables(spark, tables_dir)
    root = state_dir or job_root(spark, tables_dir, "organisation_refresh")
    since = f"{p.since:%Y%m%dT%H%M%S}" if p.since else "ever"
    label = version or f"run-{p.run_ts:%Y%m%dT%H%M%S}-since-{since}"
    # The business branch is the costly part; it is computed once, written to the run's work
    # folder (which also cuts its lineage), and both outputs read it from there.
    work = VersionedTable(spark, f"{root}/work/business_rows").write(business_rows(t, p), label)
    rows = spark.read.parquet(work.path)
    VersionedTable(spark, f"{root}/rejected_values").write(rejected_values(t, p, rows), label)
    snapshot = refreshed_organisation(t, p, target, rows).drop("_matched")
    commit = VersionedTable(spark, f"{root}/organisation").write(snapshot, label, mark=p.run_ts)
    return spark.read.parquet(commit.path)


def organisation_refresh(
    spark: SparkSession,
    tables_dir: str,
    since: dt.datetime = DEFAULT_SINCE,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    task: str = DEFAULT_TASK,
    state_dir: str | None = None,
) -> DataFrame:
    """Patch the organisation table with the changes since ``since``; the full new snapshot."""
    return run_refresh(spark, tables_dir, RefreshParams(since=since, run_ts=run_ts, task=task), state_dir)


CATCH_UP_MARKS = tuple(
    dt.datetime(y, m, 1)
    for y, m in [(2024, 7), (2024, 8), (2024, 9), (2024, 10), (2024, 11), (2024, 12), (2025, 1)]
)


REFRESH_TABLES = (*STAGING_TABLES, "party", "code_xref", "organisation")


def input_state(t: Tables) -> tuple:
    """What the refresh reads, as one number over the names, sizes and times of its table files."""
    files = [t[n].select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for n in REFRESH_TABLES]
    every = reduce(DataFrame.union, files).distinct()
    number = F.xxhash64(*every.columns).cast("decimal(38,0)")
    return tuple(every.agg(F.count(F.lit(1)), F.sum(number)).first())


def catch_up_versions(
    spark: SparkSession,
    tables_dir: str,
    marks: tuple[dt.datetime, ...] = CATCH_UP_MARKS,
    task: str = DEFAULT_TASK,
    state_dir: str | None = None,
) -> list[tuple[dt.datetime, str]]:
    """Replay missed runs in order and return (run mark, snapshot path) of every run.

    Run i uses mark i-1 as its last-run time and mark i as now, on the snapshot committed by
    the run before.  The staging tables are read once, into candidates that every run filters.  Each run commits its own version, so a stopped replay resumes after the
    last completed run.  Only a replay of the same table files, marks, task and rules is resumed,
    and only while it is unfinished; a finished one is never returned in place of a new replay.
    """
    root = state_dir or job_root(spark, tables_dir, "refresh_catch_up")
    t = Tables(spark, tables_dir)
    snapshots = VersionedTable(spark, f"{root}/organisation")
    runs = [RefreshParams(since=a, run_ts=b, task=task) for a, b in zip(marks, marks[1:])]
    chain = hashlib.sha256(repr((input_state(t), runs)).encode()).hexdigest()[:16]
    finished = snapshots.labels().where(F.col("version").startswith(f"{chain}-") & F.col("version").endswith(f"-run{len(runs)}")).count()
    current, candidates = t["organisation"], None
    out = []
    for i, p in enumerate(runs, 1):
        label = f"{chain}-replay{finished + 1}-run{i}"
        done = snapshots.find(label)
        if done is None:
            if candidates is None:
                candidates = stored(change_candidates(t, p), "candidates")
            changes = _one_per_key(candidates.where(_changed("changed_on", p)))
            snapshot = refreshed_organisation(t, p, current, None, changes).drop("_matched")
            done = snapshots.write(snapshot, label, mark=p.run_ts)
        current = spark.read.parquet(done.path)
        out.append((p.run_ts, done.path))
    return out


def refresh_catch_up(
    spark: SparkSession,
    tables_dir: str,
    marks: tuple[dt.datetime, ...] = CATCH_UP_MARKS,
    task: str = DEFAULT_TASK,
    state_dir: str | None = None,
) -> DataFrame:
    """The snapshot after replaying the missed runs over ``marks`` (see ``catch_up_versions``)."""
    versions = catch_up_versions(spark, tables_dir, marks, task, state_dir)
    if not versions:
        return Tables(spark, tables_dir)["organisation"]
    return spark.read.parquet(versions[-1][1])
