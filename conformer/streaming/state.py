"""What streaming jobs keep between micro-batches: rows appended per batch, visible once it is committed.

A micro-batch writes its rows under a tag of its own and commits all it wrote with one log record.
Rows of an attempt that stopped before its commit are never read, and a batch that Spark replays after
its commit is skipped, so nothing is lost or applied twice.  A batch never rewrites rows of earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.sources.tables import SCHEMAS

#: Folders per table; a micro-batch reads only those that its ids fall in.
BUCKETS = 64
LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("tag", T.StringType())])
#: Where a stored row lies and which batch wrote it.
PLACE = T.StructType(
    [
        T.StructField("_batch_id", T.LongType()),
        T.StructField("_bucket", T.IntegerType()),
        T.StructField("_tag", T.StringType()),
    ]
)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder (or a single parquet file) as a file stream with the table's declared schema.

    Every file in the folder is one unit of arrival; ``max_files_per_trigger`` splits what has
    arrived into several micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        # A file stream watches a folder or a glob; a one-character class turns the file name
        # into a glob that matches just that file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def bucket_of(column: Column) -> Column:
    """The hash bucket of an id; rows are spread over ``BUCKETS`` folders by it."""
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


class BatchStore:
    """Tables that micro-batches append to, under one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def committed(self, batch_id: int) -> bool:
        return not self._log().where(F.col("batch_id") == batch_id).isEmpty()

    def begin(self, batch_id: int) -> Batch:
        return Batch(self, batch_id, f"{batch_id:012d}-{uuid.uuid4().hex[:12]}")

    def rows(self, name: str, schema: T.StructType, buckets: Sequence[int] | None = None, own: str | None = None) -> DataFrame:
        """Committed rows of a table with their ``_batch_id``, and those of the open batch tagged ``own``.

        With ``buckets`` only the folders of these id buckets are read.
        """
        stored = T.StructType([*schema.fields, *PLACE.fields])
        try:
            df = self.spark.read.schema(stored).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = self.spark.createDataFrame([], stored)
        if buckets is not None:
            df = df.where(F.col("_bucket").isin(list(buckets)))
        tags = self._log().select(F.col("tag").alias("_tag"))
        if own is not None:
            tags = tags.unionByName(self.spark.range(1).select(F.lit(own).alias("_tag")))
        return df.join(tags, "_tag", "left_semi").select(*schema.fieldNames(), "_batch_id")


@dataclass(frozen=True)
class Batch:
    """One attempt at a micro-batch: it sees its own rows, everyone else only after the commit."""

    store: BatchStore
    batch_id: int
    tag: str

    def append(self, name: str, rows: DataFrame, key: Column | None = None) -> None:
        """Write rows to a table, in the buckets of their ``key``; without one all lie in one folder."""
        bucket = F.lit(0) if key is None else bucket_of(key)
        place = (F.lit(self.batch_id).cast("long"), bucket, F.lit(self.tag))
        placed = rows.select("*", *(c.alias(n) for c, n in zip(place, PLACE.names)))
        placed.write.mode("append").partitionBy("_bucket", "_tag").parquet(f"{self.store.root}/{name}")

    def rows(self, name: str, schema: T.StructType, buckets: Sequence[int] | None = None) -> DataFrame:
        return self.store.rows(name, schema, buckets, self.tag).drop("_batch_id")

    def commit(self) -> None:
        record = self.store.spark.createDataFrame([(self.batch_id, self.tag)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.store.root}/_batches")
