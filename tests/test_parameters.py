"""Merging report parameters in layers, on made-up subjects."""

from __future__ import annotations

from pyspark.sql import functions as F

from conformer.plans.reports import merge_parameters


def test_later_layers_win_and_missing_rows_add_nothing(spark):
    base = spark.createDataFrame([(1,), (2,), (3,)], "map_id long")
    fixed = {"MAPID": F.col("map_id").cast("string"), "FOOTER": F.lit("F")}
    header = spark.createDataFrame([(1, "h1", None), (2, "h2", "x")], "map_id long, TITLE string, FOOTER string")
    state = spark.createDataFrame([(2, "Approved")], "map_id long, STATE string")
    out = {r.map_id: r.parameters for r in merge_parameters(base, "map_id", [fixed, header, state]).collect()}
    # A later layer replaces a key even with NULL; a NULL value keeps its key.
    assert out[1] == {"MAPID": "1", "FOOTER": None, "TITLE": "h1"}
    assert out[2] == {"MAPID": "2", "FOOTER": "x", "TITLE": "h2", "STATE": "Approved"}
    # No row in a lookup layer adds none of its keys.
    assert out[3] == {"MAPID": "3", "FOOTER": "F"}
