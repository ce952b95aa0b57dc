"""Checks and profiles of the refresh inputs, to run before a refresh and to monitor the feed.

Each check is one grouped aggregate per table (combined map-side before its shuffle) or an
anti/semi join against a key set reduced to distinct keys first, so no output needs a key's
rows in one task and none grows with anything but the number of distinct keys it reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.functions.values import is_blank
from conformer.plans import refresh as R
from conformer.plans.refresh import ATTRIBUTES, RefreshParams, ts_lit
from conformer.sources.tables import Tables

KINDS = ("B", "P")
ID_TYPES = ("COREG", "VATREG", "DUNS")
# Run date after which an effective date counts as future in the quality report.
QUALITY_RUN_DATE = "2025-01-02"

DUPLICATE_TABLES = (
    "entity_identifier",
    "entity_attribute",
    "entity_name",
    "case_attribute",
    "ref_data",
    "code_xref",
    "mapping_details",
    "workflow_status",
)
PROFILED_TABLES = (
    "entity_attribute",
    "entity_name",
    "entity_identifier",
    "case_attribute",
    "ref_data",
    "object_history",
)
CHANGE_FEED_TABLES = ("entity", "entity_attribute", "ref_data")
# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well inside 5%.
SKETCH_RSD = 0.01


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- registry and crosswalk -------------------------------------------------------------------


def party_registry_conflicts(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Natural ids registered more than once, with their systems and allowed-system rows."""
    allowed = F.col("source_system").isin(list(p.allowed_systems))
    return (
        t["party"]
        .groupBy("party_id")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.countDistinct("source_system").alias("systems"),
            _count(allowed).alias("allowed"),
        )
        .where(F.col("keys") >= 2)
    )


def registry_orphans(t: Tables) -> DataFrame:
    """Registry rows whose natural id is neither a staging entity nor any reference-data provider."""
    entities = t["entity"].select(F.col("entity_id").alias("_id")).distinct()
    providers = R.provider_keys(t).select(F.col("provider_id").alias("_id")).distinct()
    party = t["party"]
    out = party.join(entities, party["party_id"] == entities["_id"], "left_anti")
    out = out.join(providers, out["party_id"] == providers["_id"], "left_anti")
    return out.select("party_key", "party_id", "source_system")


def target_without_registry(t: Tables) -> DataFrame:
    """Organisation rows whose party key is not in the registry."""
    keys = t["party"].select("party_key").distinct()
    return t["organisation"].join(keys, "party_key", "left_anti").select(
        "party_key", "source_system", "name", "modified_on"
    )


def organisations_deleted_at_source(t: Tables) -> DataFrame:
    """Organisation rows whose entity is deleted, or, without an entity, all of whose provider rows are.

    A NULL flag is not deleted.  Refreshes skip deleted records, so these rows are never updated again.
    """
    entities = t["entity"].select(F.col("entity_id").alias("party_id"), F.struct("deleted", "modified_on").alias("entity"))
    providers = (
        R.provider_keys(t)
        .groupBy(F.col("provider_id").alias("party_id"))
        .agg(F.min(F.coalesce("deleted", F.lit(False))).alias("deleted"), F.max("modified_on").alias("modified_on"))
        .select("party_id", F.struct("deleted", "modified_on").alias("provider"))
    )
    source = F.coalesce("entity", "provider")
    traced = t["organisation"].select("party_key", "source_system", "name").join(
        t["party"].select("party_key", "party_id"), "party_key"
    )
    return (
        traced.join(entities, "party_id", "left")
        .join(providers, "party_id", "left")
        .where(source["deleted"])
        .select(
            "party_key",
            "source_system",
            "party_id",
            F.when(F.col("entity").isNotNull(), "entity").otherwise("provider").alias("origin"),
            "name",
            source["modified_on"].alias("deleted_on"),
        )
    )


def crosswalk_conflicts(t: Tables) -> DataFrame:
    """Crosswalk codes with several targets in one domain and system, and the one kept."""
    return (
        t["code_xref"]
        .groupBy("domain", "source_system_name", "source_code")
        .agg(F.countDistinct("target_code").alias("targets"), F.max("target_code").alias("chosen"))
        .where(F.col("targets") >= 2)
    )


def unregistered_businesses(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Live businesses with no registry key in an allowed system, and their keys elsewhere."""
    allowed = F.col("source_system").isin(list(p.allowed_systems))
    reg = t["party"].groupBy(F.col("party_id").alias("entity_id")).agg(
        _count(allowed).alias("_allowed"), _count(~allowed).alias("_other")
    )
    ent = R.live_businesses(t).select("entity_id")
    j = ent.join(reg, "entity_id", "left")
    return j.where(F.coalesce(F.col("_allowed"), F.lit(0)) == 0).select(
        "entity_id", F.coalesce(F.col("_other"), F.lit(0)).cast("bigint").alias("other_systems")
    )


def unresolved_providers(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Changed data-role providers with no registry key in an allowed system."""
    ids = R.distinct_providers(t, p).select("provider_id").distinct()
    reg = t["party"].where(F.col("source_system").isin(list(p.allowed_systems))).select(
        F.col("party_id").alias("_id")
    )
    out = ids.join(reg, ids["provider_id"] == reg["_id"], "left_anti")
    padded = F.col("provider_id").startswith(" ") | F.col("provider_id").endswith(" ")
    return out.select("provider_id", padded.alias("padded"))


# --- business inputs --------------------------------------------------------------------------


def businesses_without_registration(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Changed live businesses with no live registration number, and what the refresh erases."""
    changes = R.business_changes(t, p).select("party_key", "entity_id")
    regs = R.live_registration_numbers(t).select("entity_id").distinct()
    attrs = R.attribute_pivot(t).select("entity_id", F.lit(True).alias("_attr"))
    names = R.name_pivot(t).select("entity_id", F.lit(True).alias("_name"))
    out = (
        changes.join(regs, "entity_id", "left_anti")
        .join(attrs, "entity_id", "left")
        .join(names, "entity_id", "left")
    )
    return out.select(
        "party_key",
        "entity_id",
        F.col("_attr").isNotNull().alias("has_attributes"),
        F.col("_name").isNotNull().alias("has_names"),
    )


def future_effective_attributes(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Latest attribute versions dated after the run date, with their row counts."""
    run_date = ts_lit(p.run_ts).cast("date")
    rows = R.latest_effective_attributes(t).where(F.col("effective_date") > run_date)
    return rows.groupBy("entity_id", "attr_type", "effective_date").agg(
        F.count(F.lit(1)).alias("rows")
    )


def multiple_registration_numbers(t: Tables) -> DataFrame:
    """Live businesses with several distinct live registration numbers, and the one kept."""
    ent = R.live_businesses(t).select("entity_id")
    nums = R.live_registration_numbers(t).join(ent, "entity_id", "left_semi")
    return (
        nums.groupBy("entity_id")
        .agg(F.countDistinct("id_value").alias("numbers"), F.max("id_value").alias("chosen"))
        .where(F.col("numbers") >= 2)
    )


def multiple_insolvency_cases(t: Tables) -> DataFrame:
    """Entities with several live insolvency cases and the liquidation date kept."""
    return R.insolvency_dates(t).where(F.col("cases") >= 2).select(
        "entity_id", "cases", "liquidation_date"
    )


def unmapped_type_codes(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """Set organisation type codes that the crosswalk does not translate."""
    rows = R.type_code_translation(t, p).where(F.col("targets") == 0)
    return rows.groupBy("source_code").agg(F.countDistinct("entity_id").alias("entities"))


def deleted_latest_versions(t: Tables) -> DataFrame:
    """Attribute types whose newest version is deleted, with the live date a refresh falls back to.

    One aggregate: the greatest (date, deleted) pair gives the newest date and whether a
    deleted row lies on it, since true sorts after false.
    """
    types = [a.attr_type for a in ATTRIBUTES]
    rows = t["entity_attribute"].where(F.col("attr_type").isin(types))
    newest = F.max(F.struct(F.col("effective_date"), F.coalesce(F.col("deleted"), F.lit(False))))
    fallback = F.max(F.when(F.col("deleted") == F.lit(False), F.col("effective_date")))
    g = rows.groupBy("entity_id", "attr_type").agg(
        newest.alias("_newest"), fallback.alias("fallback_date")
    )
    latest = F.col("_newest.effective_date")
    deleted_on_latest = F.col("_newest").getField("col2")
    keep = deleted_on_latest & (F.col("fallback_date").isNull() | (F.col("fallback_date") < latest))
    return g.where(keep).select(
        "entity_id", "attr_type", latest.alias("latest_date"), "fallback_date"
    )


def _attribute_blank() -> Column:
    return is_blank("free_value") & is_blank("coded_value") & is_blank("fk_value")


def attribute_type_profile(t: Tables) -> DataFrame:
    """Per attribute type: rows by flag and value state, entities and latest change."""
    d = F.col("deleted")
    return t["entity_attribute"].groupBy("attr_type").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(d == F.lit(False)).alias("live"),
        _count(d == F.lit(True)).alias("deleted"),
        _count(d.isNull()).alias("null_flag"),
        _count(_attribute_blank()).alias("blank"),
        F.countDistinct("entity_id").alias("entities"),
        F.max("modified_on").alias("latest_modified_on"),
    )


# --- staging feed profiles ---------------------------------------------------------------------


def staging_change_volume(t: Tables) -> DataFrame:
    """Daily changed rows per staging table (day NULL for rows without a stamp)."""
    frames = [
        t[name].select(
            F.lit(name).alias("table_name"),
            F.col("modified_on").cast("date").alias("day"),
            F.col("deleted"),
        )
        for name in CHANGE_FEED_TABLES
    ]
    return _union(frames).groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"), _count(F.col("deleted") == F.lit(True)).alias("deleted")
    )


def _repeat_counts(df: DataFrame) -> DataFrame:
    """One row: groups of exact repeats, rows beyond the first of each, and all rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        _count(F.col("_n") >= 2).alias("groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def staging_duplicate_rows(t: Tables) -> DataFrame:
    """Per staging extract, the groups of exact repeats and the rows beyond the first of each."""
    frames = [
        _repeat_counts(t[name]).select(F.lit(name).alias("table_name"), "groups", "extra_rows")
        for name in DUPLICATE_TABLES
    ]
    return _union(frames)


def _table_checks(name: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """(table_name, check, rows) for the given conditions plus repeated rows, from one scan.

    Equal rows are grouped first, with their number; every check then adds up those numbers.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    values = {k: F.when(c, F.col("_n")) for k, c in checks.items()} | {"repeated_rows": F.col("_n") - 1}
    counts = per_row.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(k) for k, v in values.items()])
    entries = [F.struct(F.lit(k).alias("check"), F.col(k).alias("rows")) for k in values]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))


def staging_quality_report(t: Tables) -> DataFrame:
    """Per staging table, rows breaking each expectation of the refresh (0 when none)."""
    nul = F.col("deleted").isNull()
    kind = F.col("kind")
    attr = F.col("attr_type")
    blank = reduce(
        lambda a, b: a | b,
        [(attr == F.lit(a.attr_type)) & is_blank(a.value_col) for a in ATTRIBUTES],
    )
    specs = {
        "entity": {
            "null_deleted": nul,
            "null_kind": kind.isNull(),
            "odd_kind": kind.isNotNull() & ~kind.isin(list(KINDS)),
            "null_modified_on": F.col("modified_on").isNull(),
        },
        "entity_identifier": {
            "null_deleted": nul,
            "odd_id_type": ~F.col("id_type").isin(list(ID_TYPES)),
        },
        "entity_attribute": {
            "null_deleted": nul,
            "null_modified_on": F.col("modified_on").isNull(),
            "future_effective": F.col("effective_date") > F.lit(QUALITY_RUN_DATE).cast("date"),
            "blank_value": blank,
        },
        "entity_name": {"null_deleted": nul, "null_name_type": F.col("name_type").isNull()},
        "case_attribute": {
            "null_deleted": nul,
            "null_case_deleted": F.col("case_deleted").isNull(),
            "null_seq": F.col("seq").isNull(),
        },
        "ref_data": {
            "null_deleted": nul,
            "no_separator": F.instr(F.col("field_code"), "|") == 0,
            "null_modified_on": F.col("modified_on").isNull(),
        },
    }
    return _union([_table_checks(name, t[name], checks) for name, checks in specs.items()])


def staging_profile_approx(t: Tables, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per staging column: exact rows and NULLs, and a sketch estimate of distinct values.

    One scan and one map-side-combined aggregate per table; the HyperLogLog++ sketches merge
    across partitions, so a skewed key costs nothing extra.
    """
    frames = []
    for name in PROFILED_TABLES:
        df = t[name]
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [
                F.count(F.col(c)).alias(f"_nn{i}"),
                F.approx_count_distinct(F.col(c), rsd).alias(f"_ad{i}"),
            ]
        g = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col("_rows") - F.col(f"_nn{i}")).cast("bigint").alias("nulls"),
                    F.col(f"_ad{i}").cast("bigint").alias("approx_distinct"),
                )
                for i, c in enumerate(cols)
            ]
        )
        frames.append(
            g.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries))
        )
    return _union(frames).select("table_name", "column_name", "rows", "nulls", "approx_distinct")


def provider_role_matrix(t: Tables) -> DataFrame:
    """Per provider id and role of the reference data: rows, live and deleted rows, distinct
    descriptions and the latest change, to review provider feeds before a refresh.

    Every reference-data row counts, whatever its role or id prefix; a field code without a
    separator has the empty role.
    """
    d = F.col("deleted")
    return R.provider_keys(t).groupBy("provider_id", "role").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(d == F.lit(False)).alias("live"),
        _count(d == F.lit(True)).alias("deleted"),
        F.countDistinct("description").alias("descriptions"),
        F.max("modified_on").alias("latest_modified_on"),
    )
