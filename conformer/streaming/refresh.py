"""Streaming maintenance of the organisation change set.

The six staging tables arrive as file streams (in any order and any split into files); the
registry and the crosswalk are static.  One streaming query reads all six, as one stream of rows
tagged with their table, so progress is checkpointed once and every micro-batch is handled as a
whole by ``foreachBatch``:

1. the batch's rows are appended to the landed staging tables, in hash buckets of their ids;
2. the natural ids the batch touches (entity ids, and provider ids of reference-data rows) are
   collected as a DataFrame, never on the driver;
3. the change set is recomputed for those ids only, from the buckets that hold them, and appended
   to the change rows, where the newest batch of a registry key counts (a key whose change row
   disappeared gets an empty entry);
4. one log record commits all of it.

A change row depends only on the staging rows of its own natural id, so the state after the
last batch equals the batch change set over all rows, whatever the order of arrival; late rows
simply join the landed tables and take part in the next recomputation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.values import split_packed_key
from conformer.operators.versions import greatest_per_key
from conformer.plans.refresh import RefreshParams, organisation_change_set
from conformer.sources.tables import SCHEMAS, Tables, table_path
from conformer.sources.versioned import job_root
from conformer.streaming.state import Batch, BatchStore, bucket_of, stream_table

STREAMED_TABLES = (
    "entity",
    "entity_identifier",
    "entity_attribute",
    "entity_name",
    "case_attribute",
    "ref_data",
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("party_key", T.LongType()),
        T.StructField("source_system", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("registration_number", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("trading_name", T.StringType()),
        T.StructField("vat_op", T.StringType()),
        T.StructField("vat_number", T.StringType()),
        T.StructField("employees_op", T.StringType()),
        T.StructField("employees", T.IntegerType()),
        T.StructField("type_op", T.StringType()),
        T.StructField("type_code", T.StringType()),
        T.StructField("liquidation_date", T.TimestampNTZType()),
    ]
)


def _envelope_fields() -> list[T.StructField]:
    """Every column of the streamed tables once, in first-seen order (same names share a type)."""
    seen: dict[str, T.StructField] = {}
    for name in STREAMED_TABLES:
        for f in SCHEMAS[name].fields:
            seen.setdefault(f.name, f)
    return list(seen.values())


ENVELOPE = _envelope_fields()


def _enveloped(df: DataFrame, name: str) -> DataFrame:
    """Rows of one table in the common envelope: its tag plus every column (NULL when foreign)."""
    cols = set(df.columns)
    return df.select(
        F.lit(name).alias("_table"),
        *[(F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name) for f in ENVELOPE],
    )


def _unwrap(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(F.col("_table") == F.lit(name)).select(*SCHEMAS[name].fieldNames())


CASE_LINKS = T.StructType([T.StructField("entity_id", T.StringType()), T.StructField("case_id", T.LongType())])
TOUCHED = T.StructType([T.StructField("natural_id", T.StringType())])
CHANGES = T.StructType([*STATE_SCHEMA.fields, T.StructField("_present", T.BooleanType())])


def _provider_id() -> Column:
    return split_packed_key("field_code", "|")[1]


def _buckets(ids: DataFrame, name: str) -> list[int]:
    """The buckets of these ids: at most ``BUCKETS`` small integers."""
    return [r.b for r in ids.select(bucket_of(F.col(name)).alias("b")).distinct().collect()]


def land(batch: Batch, rows: DataFrame) -> None:
    """Append a batch's rows to the landed tables.

    Case rows lie in the buckets of their cases, as a case's rows may name several entities; the
    cases of an entity are listed in a table of their own.
    """
    keys = {"ref_data": _provider_id(), "case_attribute": F.col("case_id")}
    for name in STREAMED_TABLES:
        batch.append(name, _unwrap(rows, name), keys.get(name, F.col("entity_id")))
    links = _unwrap(rows, "case_attribute").select("entity_id", "case_id").distinct()
    batch.append("case_links", links, F.col("entity_id"))


def touched_ids(batch: Batch, rows: DataFrame) -> DataFrame:
    """Natural ids whose change rows a batch can alter.

    Entity ids of the batch's rows, provider ids of its reference-data rows, and the entity ids
    of every landed row of a case the batch adds to: each of them reads the case's latest rows.
    """
    reference = F.col("_table") == F.lit("ref_data")
    ids = rows.select(F.when(reference, _provider_id()).otherwise(F.col("entity_id")).alias("natural_id"))
    cases = _unwrap(rows, "case_attribute").select("case_id").distinct()
    landed = batch.rows("case_attribute", SCHEMAS["case_attribute"], _buckets(cases, "case_id"))
    ids = ids.unionByName(landed.join(cases, "case_id", "left_semi").select(F.col("entity_id").alias("natural_id")))
    return ids.where(F.col("natural_id").isNotNull()).distinct()


def change_set_for(t: Tables, batch: Batch, ids: DataFrame, p: RefreshParams) -> DataFrame:
    """The change rows of the registry keys of these natural ids; ``_present`` is false for keys without one.

    A registry key may be shared by several natural ids, so the touched keys are widened to
    all of their natural ids before the change rows are recomputed from the landed tables.
    """
    registry = t["party"].where(F.col("source_system").isin(list(p.allowed_systems)))
    keys = registry.join(ids, F.col("party_id") == ids["natural_id"], "left_semi").select("party_key").distinct()
    all_ids = (
        registry.join(keys, "party_key", "left_semi")
        .select(F.col("party_id").alias("natural_id"))
        .unionByName(ids.select("natural_id"))
        .distinct()
    )
    buckets = _buckets(all_ids, "natural_id")
    links = batch.rows("case_links", CASE_LINKS, buckets)
    cases = links.join(all_ids, links["entity_id"] == all_ids["natural_id"], "left_semi").select("case_id").distinct()
    frames = {}
    for name in STREAMED_TABLES:
        if name == "case_attribute":
            df = batch.rows(name, SCHEMAS[name], _buckets(cases, "case_id"))
            frames[name] = df.join(cases, "case_id", "left_semi").select(*df.columns)
        else:
            df = batch.rows(name, SCHEMAS[name], buckets)
            natural_id = _provider_id() if name == "ref_data" else df["entity_id"]
            frames[name] = df.join(all_ids, natural_id == all_ids["natural_id"], "left_semi")
    changes = organisation_change_set(t.with_tables(**frames), p).withColumn("_present", F.lit(True))
    return keys.join(changes, "party_key", "left").select(
        *STATE_SCHEMA.fieldNames(), F.coalesce("_present", F.lit(False)).alias("_present")
    )


def current_changes(store: BatchStore) -> DataFrame:
    """The change set after the last committed batch: each registry key's newest row."""
    newest = greatest_per_key(store.rows("changes", CHANGES), ["party_key"], ["_batch_id"])
    return newest.where("_present").select(*STATE_SCHEMA.fieldNames())


def run_organisation_refresh_stream(
    spark: SparkSession,
    tables_dir: str,
    stream_dirs: dict[str, str] | None = None,
    p: RefreshParams = RefreshParams(),
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every staging file that has arrived, then return the change-set state table.

    ``stream_dirs`` gives the folder each staging table arrives in (default: the zone's
    tables).  Runs with an available-now trigger and resumes from its checkpoint on the next
    call, so files that arrive later are picked up then.
    """
    t = Tables(spark, tables_dir)
    root = state_dir or job_root(spark, tables_dir, "organisation_refresh_stream")
    dirs = stream_dirs or {}
    streams = [
        _enveloped(
            stream_table(spark, dirs.get(name) or table_path(tables_dir, name), name, max_files_per_trigger),
            name,
        )
        for name in STREAMED_TABLES
    ]
    rows = reduce(lambda a, b: a.unionByName(b), streams)
    store = BatchStore(spark, f"{root}/tables")

    def process(arrived: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id):
            return
        batch = store.begin(batch_id)
        land(batch, arrived)
        # Written once, so that later steps read a fixed set instead of the batch.
        batch.append("touched", touched_ids(batch, arrived))
        ids = store.rows("touched", TOUCHED, own=batch.tag).where(F.col("_batch_id") == batch_id).select("natural_id")
        batch.append("changes", change_set_for(t, batch, ids, p))
        batch.commit()

    query = (
        rows.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_changes(store)
