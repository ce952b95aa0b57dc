"""How organisations evolved, as validity intervals: across refresh runs, and by effective date.

The replayed runs of ``catch_up_versions`` give one committed snapshot per run mark.  Every
snapshot, plus the input table as of the first mark, is tagged with its mark; per key, a row
opens an interval when its values differ from the key's previous version, and the interval
closes at the next such change.  Audit stamps are left out, so a run that rewrites a row with
the same values does not open a new interval.  Each key has at most one row per run, so the
per-key windows are small however skewed the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conformer.functions.values import strict_int
from conformer.operators.pivots import attribute_versions
from conformer.operators.update import snapshot_diff
from conformer.plans.refresh import (
    ATTRIBUTES,
    CATCH_UP_MARKS,
    DEFAULT_TASK,
    RefreshParams,
    _as_text,
    business_party_keys,
    catch_up_versions,
    ts_lit,
    type_crosswalk,
)
from conformer.sources.tables import SCHEMAS, Tables

KEYS = ("party_key", "source_system")
AUDIT = ("modified_by", "modified_on")
VALUE_COLUMNS = tuple(
    f.name for f in SCHEMAS["organisation"].fields if f.name not in KEYS and f.name not in AUDIT
)


def snapshot_history(
    spark: SparkSession,
    tables_dir: str,
    marks: tuple[dt.datetime, ...] = CATCH_UP_MARKS,
    task: str = DEFAULT_TASK,
    state_dir: str | None = None,
) -> DataFrame:
    """(keys, valid_from, valid_to, values...) with one row per interval of unchanged values."""
    versions = catch_up_versions(spark, tables_dir, marks, task, state_dir)
    cols = [*KEYS, *VALUE_COLUMNS]
    tagged = [Tables(spark, tables_dir)["organisation"].select(*cols, ts_lit(marks[0]).alias("_mark"))]
    tagged += [spark.read.parquet(path).select(*cols, ts_lit(mark).alias("_mark")) for mark, path in versions]
    rows = reduce(lambda a, b: a.unionByName(b), tagged)
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    by_key = Window.partitionBy(*KEYS).orderBy("_mark")
    previous = F.lag(values).over(by_key)
    opened = rows.select(*cols, "_mark", previous.isNull().alias("_first"), values.eqNullSafe(previous).alias("_same"))
    changes = opened.where(F.col("_first") | ~F.col("_same"))
    valid_to = F.lead("_mark").over(by_key)
    return changes.select(
        *KEYS, F.col("_mark").alias("valid_from"), valid_to.alias("valid_to"), *VALUE_COLUMNS
    )


def catch_up_diff(
    spark: SparkSession,
    tables_dir: str,
    marks: tuple[dt.datetime, ...] = CATCH_UP_MARKS,
    task: str = DEFAULT_TASK,
    state_dir: str | None = None,
) -> DataFrame:
    """Every value the replayed runs changed: the input table against the last committed snapshot.

    Audit stamps included, so a row rewritten with equal values still shows its new stamp.
    """
    versions = catch_up_versions(spark, tables_dir, marks, task, state_dir)
    before = Tables(spark, tables_dir)["organisation"]
    after = spark.read.parquet(versions[-1][1]) if versions else before
    columns = [*VALUE_COLUMNS, *AUDIT]
    return snapshot_diff(before, after, KEYS, columns, _as_text)


def business_history(t: Tables, p: RefreshParams = RefreshParams()) -> DataFrame:
    """The VAT number, employee count, type and SIC code of every registered business over time.

    One row per longest span of equal values, from ``valid_from`` until before ``valid_to`` (NULL for the
    last).  Rows are reduced to one per entity and date first, so the windows over an entity hold no
    more rows than there are effective dates, however many attribute rows it has.
    """
    versions = attribute_versions(t["entity_attribute"], "entity_id", ATTRIBUTES, "effective_date")
    # A struct tells a version that clears the value from a date without a version of that type.
    held = [F.max(F.when(F.col("attr_type") == a.attr_type, F.struct("value"))).alias(a.name) for a in ATTRIBUTES]
    dated = Window.partitionBy("entity_id").orderBy("effective_date")
    filled = versions.groupBy("entity_id", "effective_date").agg(*held).select(
        "entity_id", "effective_date", *(F.last(a.name, ignorenulls=True).over(dated)["value"].alias(a.name) for a in ATTRIBUTES)
    )
    # The crosswalk is a fixed list of codes, so it is broadcast.
    codes = F.broadcast(type_crosswalk(t, p).select(F.col("source_code").alias("type"), F.col("target_code").alias("type_code")))
    values = filled.join(codes, "type", "left").select(
        "entity_id",
        F.col("effective_date").alias("valid_from"),
        F.struct(F.col("vat").alias("vat_number"), strict_int(F.col("employees")).alias("employees"), "type_code", F.col("sic").alias("sic_code")).alias("now"),
    )
    order = Window.partitionBy("entity_id").orderBy("valid_from")
    starts = values.withColumn("before", F.lag("now").over(order)).where("NOT now <=> before")
    spans = starts.withColumn("valid_to", F.lead("valid_from").over(order))
    keys = business_party_keys(t, p).select("party_key", "entity_id")
    return keys.join(spans, "entity_id").select("party_key", "entity_id", "valid_from", "valid_to", "now.*")
