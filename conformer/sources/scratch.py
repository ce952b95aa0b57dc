"""Work tables: results that several later steps read, written once to the shared folder.

A work table cuts the lineage of its DataFrame, so a lost executor costs a reread instead of a
recomputation, and every reader sees the same rows.  Each call writes to a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from conformer.sources.versioned import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as parquet to the cluster's shared work folder and read back."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
