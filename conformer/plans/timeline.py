"""How reports and their mappings change over time: held workflow states, reports as they once stood, and dataset
sizes between exports.

A very active mapping has a large share of the history, so its rows are never ordered in one task.  They are
ordered within each day, and one small row per mapping and day links the days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.functions.json_fields import holds_string_or_null, json_string_field
from conformer.operators.lookups import code_lookup
from conformer.operators.versions import greatest_per_key
from conformer.plans import reports as R
from conformer.sources.tables import Tables

DAY = ["object_id", "day"]


def _state_starts(changes: DataFrame) -> DataFrame:
    """Rows whose state differs from the one before, with their place among the object's ``total`` rows."""
    within = Window.partitionBy(*DAY).orderBy("changed_at")
    days = Window.partitionBy("object_id").orderBy("day")
    state = F.struct("state")
    per_day = changes.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("changed_at", "state")).alias("last"))
    links = per_day.select(
        *DAY,
        F.lag(F.struct("last.state")).over(days).alias("day_before"),
        (F.sum("n").over(days) - F.col("n")).alias("rows_before"),
        F.sum("n").over(Window.partitionBy("object_id")).alias("total"),
    )
    rows = changes.withColumn("row_before", F.lag(state).over(within)).withColumn("number", F.row_number().over(within))
    before = F.coalesce("row_before", "day_before")
    return (
        rows.join(links, DAY)
        .where(before.isNull() | ~F.col("state").eqNullSafe(before["state"]))
        .select(*DAY, "changed_at", "state", (F.col("rows_before") + F.col("number")).alias("number"), "total")
    )


def workflow_state_timeline(t: Tables) -> DataFrame:
    """Intervals during which each mapping held each workflow status; the last one of a mapping is open.

    Changes without a time are left out, and of several at one time the greatest id counts.  An unreadable
    status is a state of its own (NULL).
    """
    timed = R.status_change_history(t).where(F.col("changed_at").isNotNull())
    changes = greatest_per_key(
        timed.select("object_id", "changed_at", "history_id", F.col("to_status").alias("state")),
        ["object_id", "changed_at"],
        ["history_id"],
    ).select("object_id", "changed_at", "state", F.col("changed_at").cast("date").alias("day"))
    starts = _state_starts(changes)
    start = F.struct("changed_at", "number")
    days = Window.partitionBy("object_id").orderBy("day")
    links = starts.groupBy(*DAY).agg(F.min(start).alias("first")).select(*DAY, F.lead("first").over(days).alias("day_after"))
    after = F.coalesce(F.lead(start).over(Window.partitionBy(*DAY).orderBy("changed_at")), "day_after")
    return (
        starts.join(links, DAY)
        .withColumn("after", after)
        .select(
            "object_id",
            F.col("changed_at").alias("valid_from"),
            F.col("after.changed_at").alias("valid_to"),
            "state",
            F.expr("CAST(CAST(after.changed_at - changed_at AS INTERVAL SECOND) AS BIGINT)").alias("seconds"),
            (F.coalesce("after.number", F.col("total") + 1) - F.col("number")).alias("changes"),
        )
    )


def _values_before_edits(t: Tables, later: Column) -> DataFrame:
    """(map_id, one column per header field): the value that the field's first later edit replaced.

    A column holds a struct with ``old``, which may be NULL, or is NULL when the field was not edited later.
    """
    edit = code_lookup(t["code_xref"], R.HISTORY_TYPE_DOMAIN, R.HEADER_EDIT).cast("int")
    edits = R.history_dataset(t).where(later & (F.col("history_type_id") == edit) & holds_string_or_null("description", "old"))
    edits = edits.select(
        "map_id",
        json_string_field("description", "field").alias("field"),
        F.struct("changed_at", "history_id", json_string_field("description", "old").alias("old")).alias("edit"),
    )
    firsts = (F.min(F.when(F.col("field") == c, F.col("edit"))).alias(h.upper()) for c, h in zip(R.CUSTOM_FIELDS, R.HEADER_FIELDS))
    return edits.where(F.col("field").isin(list(R.CUSTOM_FIELDS))).groupBy("map_id").agg(*firsts)


def report_as_of(t: Tables, as_of: dt.datetime, p: R.ReportParams = R.ReportParams()) -> DataFrame:
    """Every mapping's parameters and history as they stood at ``as_of``.

    History rows after that moment are left out, the workflow state follows from the rest, and header fields
    get the value they had before their first later edit.  Rows without a time count as earlier.  Workflow
    positions have no history, so today's apply.
    """
    later = F.coalesce(F.col("changed_at") > F.lit(as_of).cast("timestamp_ntz"), F.lit(False))
    then = t.with_tables(object_history=t["object_history"].where(~later))
    names = [h.upper() for h in R.HEADER_FIELDS]
    bundle = R.report_bundle(then, p).join(_values_before_edits(t, later), "map_id", "left")

    def restored(name: Column, value: Column) -> Column:
        for field in names:
            value = F.when((name == field) & F.col(field).isNotNull(), F.col(field)["old"]).otherwise(value)
        return value

    return bundle.select("map_id", F.transform_values("parameters", restored).alias("parameters"), "history")


def report_dataset_drift(t: Tables) -> DataFrame:
    """Rows of every mapping's report datasets now and at the last export that succeeded, and how they changed."""
    sizes = R.bundle_sizes(t).select("map_id", F.explode(F.create_map(
        F.lit("history"), "history_rows", F.lit("workflow"), "workflow_rows",
    )).alias("dataset", "current_rows"))
    exports = t["export_log"].where(F.col("row_count").isNotNull())
    previous = greatest_per_key(exports, ["map_id", "dataset"], ["exported_at", "entry_id"]).select(
        "map_id", "dataset", F.col("row_count").alias("previous_rows")
    )
    change = F.col("current_rows") - F.col("previous_rows")
    status = (
        F.when(F.col("previous_rows").isNull(), "new")
        .when(F.col("current_rows").isNull(), "gone")
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
        .otherwise("same")
    )
    return sizes.join(previous, ["map_id", "dataset"], "full").select(
        "map_id", "dataset", "previous_rows", "current_rows", change.alias("change"), status.alias("status")
    )
