"""Records that a refresh cannot reach yet: registry keys and target rows for them.

A refresh patches rows that exist and drops records without a registry key.  Registration gives
keys to live businesses and data-role providers that have none, and a load inserts the organisation
rows that registered records lack.  Both write a new version and leave every existing row alone, and
a second run over what the first one wrote adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.operators.ordinals import ordinal_within
from conformer.operators.pivots import SET
from conformer.operators.update import missing_rows
from conformer.plans.refresh import (
    DEFAULT_RUN_TS,
    RefreshParams,
    data_role_providers,
    live_businesses,
    organisation_change_set,
    ts_lit,
)
from conformer.sources.scratch import stored
from conformer.sources.tables import Tables
from conformer.sources.versioned import VersionedTable, job_root


def unregistered_ids(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """(party_id, origin) of live businesses and data-role providers with no key in an allowed system.

    Empty ids and ids with a leading or trailing space are left out: they need correction first.
    """
    businesses = live_businesses(t).select(F.col("entity_id").alias("party_id"), F.lit("business").alias("origin"))
    providers = data_role_providers(t, p).select(F.col("provider_id").alias("party_id"), F.lit("provider").alias("origin"))
    sound = (F.col("party_id") != "") & (F.col("party_id") == F.trim("party_id"))
    # 'business' sorts before 'provider', so it wins where an id is both.
    ids = businesses.union(providers).where(sound).groupBy("party_id").agg(F.min("origin").alias("origin"))
    return missing_rows(t["party"].where(F.col("source_system").isin(list(p.allowed_systems))), ids, ["party_id"])


def new_registrations(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """A new registry row for every unregistered id, with its origin.

    Keys follow the greatest key in use, in the order of the ids.  Ids are sorted and numbered in
    parallel and the numbers written once, so a task that is retried cannot hand out other keys.
    """
    greatest = t["party"].agg(F.coalesce(F.max("party_key"), F.lit(0))).first()[0]
    numbered = ordinal_within(unregistered_ids(t, p), [], ["party_id"])
    return numbered.select(
        "party_id",
        (F.col("ordinal") + F.lit(greatest)).cast("bigint").alias("party_key"),
        F.lit(p.output_system).cast("int").alias("source_system"),
        "origin",
    )


def party_registration(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, registry: DataFrame | None = None
) -> DataFrame:
    """Register every unregistered id and return the new rows.

    The extended registry, old and new rows, is written as a new version of the table ``party``
    under ``state_dir``.  ``registry`` stands in for the zone's own, to go on from an earlier version.
    """
    t = Tables(spark, tables_dir)
    t = t if registry is None else t.with_tables(party=registry)
    added = stored(new_registrations(t), "registrations")
    root = state_dir or job_root(spark, tables_dir, "party_registration")
    VersionedTable(spark, f"{root}/party").write(t["party"].unionByName(added.drop("origin")), "registration")
    return added


def missing_organisations(t: Tables, p: RefreshParams) -> DataFrame:
    """A new target row for every registered record without one in the output system."""
    target = t["organisation"]
    changes = missing_rows(target, organisation_change_set(t, p), ["party_key", "source_system"])
    values = {c: F.col(c) for c in ("party_key", "source_system", "registration_number", "name", "trading_name", "liquidation_date")}
    for column, op in (("vat_number", "vat_op"), ("employees", "employees_op"), ("type_code", "type_op")):
        values[column] = F.when(F.col(op) == SET, F.col(column))
    values["self_service"] = F.lit(p.self_service)
    for who, when in (("created_by", "created_on"), ("modified_by", "modified_on")):
        values |= {who: F.lit(p.task), when: ts_lit(p.run_ts)}
    return changes.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in target.schema))


def organisation_load(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    task: str = "load",
    state_dir: str | None = None,
    target: DataFrame | None = None,
    registry: DataFrame | None = None,
) -> DataFrame:
    """Insert the missing organisation rows and return the full new snapshot, written as a new version.

    Every live record with a key counts, whenever it changed.  ``target`` and ``registry`` stand in for
    the zone's own tables, such as an earlier snapshot or the registry that a registration extended.
    """
    given = {"organisation": target, "party": registry}
    t = Tables(spark, tables_dir).with_tables(**{name: df for name, df in given.items() if df is not None})
    snapshot = t["organisation"].unionByName(missing_organisations(t, RefreshParams(since=None, run_ts=run_ts, task=task)))
    root = state_dir or job_root(spark, tables_dir, "organisation_load")
    commit = VersionedTable(spark, f"{root}/organisation").write(snapshot, f"load-{run_ts:%Y%m%dT%H%M%S}", mark=run_ts)
    return spark.read.parquet(commit.path)
