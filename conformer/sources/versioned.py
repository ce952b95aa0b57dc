"""Versioned tables: immutable snapshots plus an append-only commit log.

A version is written to a folder of its own that no other write uses, then a one-row commit
record is appended to ``_log``.  Readers only see versions with a commit record, so a job that
stops half way leaves nothing visible, and a rerun simply writes and commits a fresh folder.
Nothing is ever overwritten or deleted.  Both the data and the log are written with Spark's own
writers, so the root can be any file system the cluster shares (HDFS, object stores, NFS).

The commit record also carries the run mark of the job that produced the version, so a
last-run mark advances only once the data it describes is durable.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("mark", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: the cluster's checkpoint folder, else the warehouse."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/conformer"


def zone_key(tables_dir: str) -> str:
    """A stable short name for a source zone, used to keep state of different zones apart."""
    path = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def job_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Default state folder of one job over one source zone."""
    return f"{shared_root(spark)}/{zone_key(tables_dir)}/{job}"


@dataclass(frozen=True)
class Commit:
    version: str
    seq: int
    path: str
    mark: dt.datetime | None
    note: str | None


class VersionedTable:
    """A table whose every write is a new committed version under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def labels(self) -> DataFrame:
        """The version label of every commit."""
        log = self._log()
        return self.spark.createDataFrame([], "version string") if log is None else log.select("version")

    def commits(self) -> list[Commit]:
        """All commit records, oldest first, for a look at the whole history."""
        log = self._log()
        return [] if log is None else [Commit(*r[:5]) for r in log.orderBy("seq", "committed_at").collect()]

    def find(self, version: str) -> Commit | None:
        """The last commit of a given version label, if any."""
        return self.latest(version)

    def latest(self, version: str | None = None) -> Commit | None:
        """The last commit, of a given version label if there is one; only this record is fetched."""
        log = self._log()
        if log is None:
            return None
        wanted = log if version is None else log.where(F.col("version") == version)
        rows = wanted.orderBy(F.desc("seq"), F.desc("committed_at")).limit(1).collect()
        return Commit(*rows[0][:5]) if rows else None

    def read(self, commit: Commit | None = None) -> DataFrame | None:
        commit = commit or self.latest()
        if commit is None:
            return None
        return self.spark.read.parquet(commit.path)

    def write(
        self,
        df: DataFrame,
        version: str,
        mark: dt.datetime | None = None,
        note: str | None = None,
        partition_by: list[str] | None = None,
    ) -> Commit:
        """Write ``df`` as a new version and commit it; returns the commit."""
        path = f"{self.root}/data/{_safe(version)}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        previous = self.latest()
        seq = (previous.seq + 1) if previous else 0
        record = self.spark.createDataFrame(
            [(version, seq, path, mark, note, dt.datetime.now().replace(tzinfo=None))], LOG_SCHEMA
        )
        record.coalesce(1).write.mode("append").json(self.log_path)
        return Commit(version, seq, path, mark, note)


def _safe(label: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in label)
