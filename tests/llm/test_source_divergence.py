"""Source divergence against reference SQL, and over small made-up documents."""

from __future__ import annotations

import pytest

from conformer.llm.source_divergence import DIVERGENCE_SQL, source_divergence
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_for


@pytest.mark.parametrize("zone", ["sf0.001", "sf0.01"])
def test_tables_equal_sql(spark, zone):
    docs = spark.read.parquet(str(data_dir() / zone / "documents.parquet"))
    assert assert_same(source_divergence(docs), duckdb_for(data_dir() / zone), DIVERGENCE_SQL, zone) > 0


def test_odd_rows_equal_sql(spark, scratch_dir):
    """Copies across sources, missing values, a source without terms, and a language without kept terms."""
    rows = [(i % 7, "Über uns: don't, Über", "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(i, "über the the end" + " x" * (i % 4), "en", None if i % 2 else "s1", 2) for i in range(12)]
    rows += [(None, None, "en", "quiet", 3), (1, "12 !?", None, "s1", 3), (1, "rare words", "fr", "s1", 3), (2, "", "fr", "s2", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")
    docs.write.parquet(f"{scratch_dir}/documents")
    con = duckdb_for(scratch_dir)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{scratch_dir}/documents/*.parquet')")
    assert assert_same(source_divergence(docs), con, DIVERGENCE_SQL) > 10
    assert source_divergence(docs.filter("false")).count() == 0
