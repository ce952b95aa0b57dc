"""Report data for mappings: header fields, workflow state, merged parameters and datasets.

All subjects are handled in one pass: every lookup is a join on ``map_id`` instead of a query
per id, and the per-mapping inputs are reduced to one row per ``map_id`` before they meet, so
the joins share one hash partitioning.  Type ids are looked up with uncorrelated scalar
subqueries: a missing row gives no match, two rows fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.json_fields import is_json_object, json_string_field
from conformer.operators.lookups import code_lookup, existence_join
from conformer.operators.running import max_before
from conformer.operators.versions import greatest_per_key
from conformer.sources.tables import Tables

OBJECT_TYPE_DOMAIN = "ObjectType"
HISTORY_TYPE_DOMAIN = "HistoryType"
MAPPING_OBJECT = "MM_MAPPING"
STATUS_CHANGE = "STATUSCHANGE"
HEADER_EDIT = "EDIT"
STAGE_DOMAIN = "WorkflowStage"
WORKFLOW_DOMAIN = "Workflow"
CUSTOM_FIELDS = ("custom1", "custom2", "custom3", "custom4", "custom5")
HEADER_FIELDS = tuple(f"user_defined_field{i}" for i in range(1, 6))

HISTORY_ENTRY = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("history_type_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)
WORKFLOW_ENTRY = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("stage_id", T.IntegerType()),
        T.StructField("workflow_id", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class ReportParams:
    """Fixed report parameters supplied by the caller."""

    subreport_dir: str = "/reports/sub/"
    licensee: str = "LICENSEE"
    footer: str = "FOOTER"


def mapping_type_id(t: Tables) -> Column:
    """Object type id of mappings, from the crosswalk (scalar subquery)."""
    return code_lookup(t["code_xref"], OBJECT_TYPE_DOMAIN, MAPPING_OBJECT).cast("int")


def status_change_type_id(t: Tables) -> Column:
    """History type id of status changes, from the crosswalk (scalar subquery)."""
    return code_lookup(t["code_xref"], HISTORY_TYPE_DOMAIN, STATUS_CHANGE).cast("int")


def subjects(t: Tables) -> DataFrame:
    """Distinct mapping ids: one report per id."""
    return t["mapping_details"].select("map_id").distinct()


# --- workflow positions -------------------------------------------------------------------


def _defined_codes(t: Tables, domain: str, alias: str) -> DataFrame:
    return (
        t["code_xref"]
        .where(F.col("domain") == F.lit(domain))
        .select(F.col("source_code").alias(alias))
        .distinct()
    )


def workflow_positions(t: Tables) -> DataFrame:
    """Every workflow status row with whether its stage and its workflow are defined.

    The definition lists are distinct before the join, so repeated definitions never multiply
    rows, and every status row, repeats included, comes out once.
    """
    ws = t["workflow_status"]
    # Workflow definitions come from the crosswalk, a fixed list of codes whatever the data size,
    # so they are broadcast and the status rows are not shuffled for these lookups.
    stages = F.broadcast(_defined_codes(t, STAGE_DOMAIN, "_stage_code").withColumn("_stage_ok", F.lit(True)))
    flows = F.broadcast(_defined_codes(t, WORKFLOW_DOMAIN, "_flow_code").withColumn("_flow_ok", F.lit(True)))
    j = ws.join(stages, ws["stage_id"].cast("string") == stages["_stage_code"], "left").join(
        flows, ws["workflow_id"].cast("string") == flows["_flow_code"], "left"
    )
    return j.select(
        *ws.columns,
        F.col("_stage_ok").isNotNull().alias("stage_defined"),
        F.col("_flow_ok").isNotNull().alias("workflow_defined"),
    )


def valid_workflow_objects(t: Tables) -> DataFrame:
    """Workflow status rows whose stage and workflow both exist."""
    pos = workflow_positions(t)
    return pos.where(
        F.col("stage_id").isNotNull() & F.col("stage_defined") & F.col("workflow_defined")
    ).select(*t["workflow_status"].columns)


def invalid_workflow_positions(t: Tables) -> DataFrame:
    """Workflow status rows pointing to an undefined stage or workflow, with the first reason."""
    pos = workflow_positions(t)
    reason = (
        F.when(F.col("stage_id").isNull(), F.lit("no_stage"))
        .when(~F.col("stage_defined"), F.lit("undefined_stage"))
        .when(~F.col("workflow_defined"), F.lit("undefined_workflow"))
    )
    return (
        pos.select(*t["workflow_status"].columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# --- history --------------------------------------------------------------------------------


def _status_rows(t: Tables) -> DataFrame:
    h = t["object_history"]
    return h.where(
        (F.col("object_type_id") == mapping_type_id(t))
        & (F.col("history_type_id") == status_change_type_id(t))
    )


def status_change_history(t: Tables) -> DataFrame:
    """Status-change rows of mappings with the parsed new status and source node."""
    return _status_rows(t).select(
        "history_id",
        "object_id",
        "changed_at",
        json_string_field("description", "toStatus").alias("to_status"),
        json_string_field("description", "fromNode").alias("from_node"),
    )


def latest_status_change(t: Tables) -> DataFrame:
    """Latest status change of every object: newest time (NULL last), then greatest id."""
    rows = status_change_history(t)
    best = greatest_per_key(rows, ["object_id"], ["changed_at", "history_id"])
    return best.select("history_id", "object_id", "changed_at", "to_status", "from_node")


def status_transition_counts(t: Tables) -> DataFrame:
    """Changes and distinct objects per month, source node and new status."""
    rows = status_change_history(t).where(F.col("changed_at").isNotNull())
    return rows.groupBy(
        F.trunc(F.col("changed_at").cast("date"), "month").alias("month"), "from_node", "to_status"
    ).agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("object_id").alias("objects"))


def malformed_history_payloads(t: Tables) -> DataFrame:
    """Status-change rows whose payload yields no status, with why."""
    rows = _status_rows(t).where(json_string_field("description", "toStatus").isNull())
    reason = (
        F.when(F.col("description").isNull(), F.lit("null"))
        .when(~is_json_object("description"), F.lit("not_json"))
        .otherwise(F.lit("no_status"))
    )
    return rows.select("history_id", "object_id", reason.alias("reason"))


def history_late_rows(t: Tables) -> DataFrame:
    """Rows whose time is earlier than that of a lower-id row of the same object.

    The latest earlier-id time is a running maximum over the object's rows in id order,
    computed in id blocks so that a very active object does not land in one task.
    """
    h = t["object_history"].where(F.col("changed_at").isNotNull()).select(
        "history_id", "object_id", "object_type_id", "changed_at"
    )
    late = max_before(h, ["object_id", "object_type_id"], "history_id", "changed_at", "_prior")
    late = late.where(F.col("_prior") > F.col("changed_at"))
    # Zone-less times are subtracted as they are; the positive difference is cut to whole seconds.
    lag = F.expr("CAST(_prior - changed_at AS INTERVAL SECOND)")
    return late.select("history_id", "object_id", "object_type_id", lag.cast("bigint").alias("lag_seconds"))


# --- per-mapping state ------------------------------------------------------------------------


def workflow_state(t: Tables, only_map_id: int | None = None) -> DataFrame:
    """Current workflow state of each mapping that sits in a defined workflow."""
    m = mapping_type_id(t)
    subj = _subjects(t, only_map_id)
    positions = valid_workflow_objects(t).where(F.col("object_type_id") == m)
    if only_map_id is not None:
        positions = positions.where(F.col("object_id") == F.lit(only_map_id))
    rows = _status_rows(t)
    if only_map_id is not None:
        rows = rows.where(F.col("object_id") == F.lit(only_map_id))
    # Both filters depend on the mapping alone, so its history is reduced to one row before them.
    best = greatest_per_key(
        rows.select(F.col("object_id").alias("map_id"), "changed_at", "history_id", "description"),
        ["map_id"],
        ["changed_at", "history_id"],
    )
    best = existence_join(best, positions.select("object_id").distinct(), "map_id", "object_id")
    best = existence_join(best, subj, "map_id", "map_id")
    return best.select(
        "map_id", "history_id", json_string_field("description", "toStatus").alias("workflow_state")
    )


def mapping_state_summary(t: Tables) -> DataFrame:
    """Number of mappings per current workflow state, mappings without a state included."""
    states = workflow_state(t).select("map_id", "workflow_state", F.lit(True).alias("has_state"))
    j = subjects(t).join(states, "map_id", "left")
    return j.groupBy(
        "workflow_state", F.coalesce(F.col("has_state"), F.lit(False)).alias("has_state")
    ).agg(F.count(F.lit(1)).alias("mappings"))


def mapping_state_gaps(t: Tables) -> DataFrame:
    """Mappings that get no workflow state, with the first reason found."""
    m = mapping_type_id(t)
    ws = t["workflow_status"].where(F.col("object_type_id") == m)
    has_status = ws.select(F.col("object_id").alias("map_id")).distinct().withColumn("_st", F.lit(True))
    valid = (
        valid_workflow_objects(t)
        .where(F.col("object_type_id") == m)
        .select(F.col("object_id").alias("map_id"))
        .distinct()
        .withColumn("_vd", F.lit(True))
    )
    changes = _status_rows(t).select(F.col("object_id").alias("map_id")).distinct().withColumn("_sc", F.lit(True))
    gaps = subjects(t).join(workflow_state(t).select("map_id"), "map_id", "left_anti")
    j = gaps.join(has_status, "map_id", "left").join(valid, "map_id", "left").join(changes, "map_id", "left")
    reason = (
        F.when(F.col("_st").isNull(), F.lit("no_status"))
        .when(F.col("_vd").isNull(), F.lit("undefined_workflow"))
        .when(F.col("_sc").isNull(), F.lit("no_status_change"))
    )
    return j.select("map_id", reason.alias("reason"))


def report_header(t: Tables, only_map_id: int | None = None) -> DataFrame:
    """The five user-defined fields of each mapping, from its first row by the fields descending."""
    md = t["mapping_details"]
    if only_map_id is not None:
        md = md.where(F.col("map_id") == F.lit(only_map_id))
    best = greatest_per_key(md, ["map_id"], list(CUSTOM_FIELDS), columns=list(CUSTOM_FIELDS))
    return best.select(
        "map_id", *[F.col(c).alias(h) for c, h in zip(CUSTOM_FIELDS, HEADER_FIELDS)]
    )


def mapping_header_conflicts(t: Tables) -> DataFrame:
    """Mappings delivered more than once with differing fields, and which fields differ."""
    fields = ["map_name", *CUSTOM_FIELDS]
    versions = t["mapping_details"].distinct()
    # Distinct values of a column, NULL counted as a value of its own.
    counts = [
        (F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(f"_n_{c}") for c in fields
    ]
    g = versions.groupBy("map_id").agg(F.count(F.lit(1)).alias("versions"), *counts)
    differing = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in fields]), lambda x: x.isNotNull()
    )
    return g.where(F.col("versions") >= 2).select("map_id", "versions", differing.alias("differing_columns"))


# --- parameters and bundles --------------------------------------------------------------------


def merge_parameters(
    base: DataFrame, key: str, layers: Sequence[Mapping[str, Column] | DataFrame]
) -> DataFrame:
    """Add a ``parameters`` map merged from layers, later layers winning.

    A layer is either a mapping of names to expressions over ``base`` (present for every row)
    or a DataFrame with ``key`` and one column per parameter, at most one row per key; a
    DataFrame layer with no row for a key adds no entries, while a row with a NULL value adds
    the name with NULL.  Keys keep their first-defined order.
    """
    out = base
    defs: dict[str, list[tuple[Column, Column]]] = {}
    for i, layer in enumerate(layers):
        if isinstance(layer, DataFrame):
            names = [c for c in layer.columns if c != key]
            flag = f"_layer{i}"
            renamed = layer.select(
                key, F.lit(True).alias(flag), *[F.col(n).alias(f"{flag}_{n}") for n in names]
            )
            out = out.join(renamed, key, "left")
            present = F.col(flag).isNotNull()
            for n in names:
                defs.setdefault(n, []).append((present, F.col(f"{flag}_{n}").cast("string")))
        else:
            for n, expr in layer.items():
                defs.setdefault(n, []).append((F.lit(True), expr.cast("string")))
    entries = []
    for name, options in defs.items():
        value = None
        any_present = None
        for present, expr in reversed(options):
            value = F.when(present, expr) if value is None else value.when(present, expr)
            any_present = present if any_present is None else (any_present | present)
        entries.append(F.when(any_present, F.struct(F.lit(name).alias("key"), value.alias("value"))))
    params = F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    return out.select(*base.columns, params.alias("parameters"))


def _subjects(t: Tables, only_map_id: int | None) -> DataFrame:
    s = t["mapping_details"]
    if only_map_id is not None:
        s = s.where(F.col("map_id") == F.lit(only_map_id))
    return s.select("map_id").distinct()


def report_parameters(t: Tables, p: ReportParams = ReportParams(), only_map_id: int | None = None) -> DataFrame:
    """Merged parameters of each mapping: fixed entries, header fields, then workflow state."""
    fixed = {
        "MAPID": F.col("map_id").cast("string"),
        "SUBREPORT_DIR": F.lit(p.subreport_dir),
        "LICENSEDTO": F.lit(p.licensee),
        "FOOTER": F.lit(p.footer),
    }
    header = report_header(t, only_map_id).select(
        "map_id", *[F.col(h).alias(h.upper()) for h in HEADER_FIELDS]
    )
    state = workflow_state(t, only_map_id).select("map_id", F.col("workflow_state").alias("WORKFLOW_STATE"))
    return merge_parameters(_subjects(t, only_map_id), "map_id", [fixed, header, state])


def _empty_if_null(c: str, element: T.DataType) -> Column:
    return F.coalesce(F.col(c), F.array().cast(T.ArrayType(element))).alias(c)


def history_dataset(t: Tables, only_map_id: int | None = None) -> DataFrame:
    """History rows of mappings (any history type) as (map_id, columns...)."""
    h = t["object_history"].where(F.col("object_type_id") == mapping_type_id(t))
    if only_map_id is not None:
        h = h.where(F.col("object_id") == F.lit(only_map_id))
    return h.select(F.col("object_id").alias("map_id"), "history_id", "history_type_id", "description", "changed_at")


def workflow_dataset(t: Tables, only_map_id: int | None = None) -> DataFrame:
    """Workflow status rows of mappings as (map_id, node_id, stage_id, workflow_id)."""
    ws = t["workflow_status"].where(F.col("object_type_id") == mapping_type_id(t))
    if only_map_id is not None:
        ws = ws.where(F.col("object_id") == F.lit(only_map_id))
    return ws.select(F.col("object_id").alias("map_id"), "node_id", "stage_id", "workflow_id")


def report_bundle(t: Tables, p: ReportParams = ReportParams(), only_map_id: int | None = None) -> DataFrame:
    """One record per mapping with its parameters and every dataset as a sorted array.

    Each dataset is collected per ``map_id`` (combined map-side) and left-joined to the
    subjects; sorting the structs orders history by id and workflow rows by node, stage (NULL
    first) and workflow.  A mapping with no rows gets an empty array.  For subjects too large
    for one record, ``catalog_datasets`` gives the same rows in long form.
    """
    params = report_parameters(t, p, only_map_id)
    hist = history_dataset(t, only_map_id).groupBy("map_id").agg(
        F.sort_array(
            F.collect_list(F.struct("history_id", "history_type_id", "description", "changed_at"))
        ).alias("history")
    )
    flow = workflow_dataset(t, only_map_id).groupBy("map_id").agg(
        F.sort_array(F.collect_list(F.struct("node_id", "stage_id", "workflow_id"))).alias("workflow")
    )
    j = params.join(hist, "map_id", "left").join(flow, "map_id", "left")
    return j.select(
        "map_id", "parameters", _empty_if_null("history", HISTORY_ENTRY), _empty_if_null("workflow", WORKFLOW_ENTRY)
    )


def bundle_sizes(t: Tables) -> DataFrame:
    """Per mapping, the row counts of its datasets and the UTF-8 bytes of its history text."""
    hist = history_dataset(t).groupBy("map_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.sum(F.octet_length("description")).alias("history_bytes"),
    )
    flow = workflow_dataset(t).groupBy("map_id").agg(F.count(F.lit(1)).alias("workflow_rows"))
    j = subjects(t).join(hist, "map_id", "left").join(flow, "map_id", "left")
    return j.select(
        "map_id",
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce("workflow_rows", F.lit(0)).cast("bigint").alias("workflow_rows"),
        F.coalesce("history_bytes", F.lit(0)).cast("bigint").alias("history_bytes"),
    )


def document_names(t: Tables) -> DataFrame:
    """File name of each mapping's document: id, '_', its greatest name made path-safe, '.json'."""
    names = t["mapping_details"].groupBy("map_id").agg(F.max("map_name").alias("map_name"))
    safe = F.regexp_replace(F.col("map_name"), r"[^A-Za-z0-9._-]", "_")
    return names.select(
        "map_id", F.concat(F.col("map_id").cast("string"), F.lit("_"), safe, F.lit(".json")).alias("document_name")
    )
