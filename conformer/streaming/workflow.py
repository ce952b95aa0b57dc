"""Streaming maintenance of each mapping's current workflow state.

History rows arrive as a stream; the mapping and workflow tables and the crosswalk are static.
A streaming aggregate keeps, per mapping, the greatest (has time, time, history id) of its
qualifying status changes in Spark's checkpointed state store, so a late row with an earlier
time never wins and a NULL time loses to any time.  Each micro-batch upserts only the mappings it
touches there, and the current states are read from that store, so there is no second copy to keep.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.json_fields import json_string_field
from conformer.plans.reports import (
    HISTORY_TYPE_DOMAIN,
    MAPPING_OBJECT,
    OBJECT_TYPE_DOMAIN,
    STATUS_CHANGE,
    subjects,
    valid_workflow_objects,
)
from conformer.sources.tables import Tables, table_path
from conformer.sources.versioned import job_root
from conformer.streaming.state import stream_table

STATE_SCHEMA = T.StructType(
    [
        T.StructField("map_id", T.LongType()),
        T.StructField("history_id", T.LongType()),
        T.StructField("workflow_state", T.StringType()),
    ]
)


def _type_id(t: Tables, domain: str, name: str) -> int | None:
    """One id of a small crosswalk: None when missing, an error when defined twice."""
    rows = (
        t["code_xref"]
        .where((F.col("domain") == F.lit(domain)) & (F.col("source_code") == F.lit(name)))
        .select(F.col("target_code").cast("int").alias("v"))
        .limit(2)
        .collect()
    )
    if len(rows) > 1:
        raise ValueError(f"{domain} {name} is defined twice")
    return rows[0].v if rows else None


def workflow_state_updates(t: Tables, history: DataFrame) -> DataFrame:
    """Streaming aggregate of the current state per mapping over a stream of history rows."""
    m = _type_id(t, OBJECT_TYPE_DOMAIN, MAPPING_OBJECT)
    h = _type_id(t, HISTORY_TYPE_DOMAIN, STATUS_CHANGE)
    positions = (
        valid_workflow_objects(t)
        .where(F.col("object_type_id") == F.lit(m))
        .select(F.col("object_id").alias("map_id"))
        .distinct()
        .join(subjects(t), "map_id", "left_semi")
    )
    rows = history.where(
        (F.col("object_type_id") == F.lit(m)) & (F.col("history_type_id") == F.lit(h))
    ).select(F.col("object_id").alias("map_id"), "history_id", "changed_at", "description")
    rows = rows.join(positions, "map_id", "left_semi")
    best = F.max(
        F.struct(
            F.col("changed_at").isNotNull().alias("timed"),
            F.col("changed_at"),
            F.col("history_id"),
            json_string_field("description", "toStatus").alias("workflow_state"),
        )
    )
    return rows.groupBy("map_id").agg(best.alias("_best")).select(
        "map_id", F.col("_best.history_id").alias("history_id"), F.col("_best.workflow_state").alias("workflow_state")
    )


def current_states(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state of every mapping after the last finished batch, from the stream's own state store."""
    try:
        stored = spark.read.format("statestore").load(checkpoint)
    except SparkRuntimeException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], STATE_SCHEMA)
    best = stored.select("key.map_id", F.col("value.max").alias("best"))
    return best.select("map_id", "best.history_id", "best.workflow_state")


def run_workflow_state_stream(
    spark: SparkSession,
    tables_dir: str,
    history_path: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every history file that has arrived, then return the state table.

    Runs with an available-now trigger: all data present at start is processed in one or more
    micro-batches and the query stops; a later call resumes from the checkpoint and picks up
    only files that arrived since.
    """
    t = Tables(spark, tables_dir)
    root = state_dir or job_root(spark, tables_dir, "workflow_state_stream")
    history = stream_table(
        spark, history_path or table_path(tables_dir, "object_history"), "object_history", max_files_per_trigger
    )
    query = (
        workflow_state_updates(t, history)
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_states(spark, f"{root}/checkpoint")
