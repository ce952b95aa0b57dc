"""Declared schemas of the staging, conformed and report tables, and a reader that uses them.

Every table that the jobs use is read with an explicit schema, so a drifted extract fails at the scan
instead of silently changing types downstream.  Other tables of a folder, such as those that only a
caller's catalog names, are read with the schema of their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "entity": _schema(("entity_id", _S), ("kind", _S), ("modified_on", _TS), ("deleted", _B)),
    "party": _schema(("party_key", _L), ("party_id", _S), ("source_system", _I)),
    "entity_identifier": _schema(
        ("entity_id", _S), ("id_type", _S), ("id_value", _S), ("deleted", _B)
    ),
    "entity_attribute": _schema(
        ("entity_id", _S),
        ("attr_type", _S),
        ("effective_date", T.DateType()),
        ("free_value", _S),
        ("coded_value", _S),
        ("fk_value", _S),
        ("modified_on", _TS),
        ("deleted", _B),
    ),
    "entity_name": _schema(("entity_id", _S), ("name_type", _S), ("name", _S), ("deleted", _B)),
    "case_attribute": _schema(
        ("case_id", _L),
        ("entity_id", _S),
        ("case_type", _S),
        ("case_deleted", _B),
        ("attr_type", _S),
        ("seq", _I),
        ("free_value", _S),
        ("deleted", _B),
    ),
    "ref_data": _schema(
        ("field_code", _S), ("description", _S), ("modified_on", _TS), ("deleted", _B)
    ),
    "code_xref": _schema(
        ("domain", _S), ("source_system_name", _S), ("source_code", _S), ("target_code", _S)
    ),
    "organisation": _schema(
        ("party_key", _L),
        ("source_system", _I),
        ("registration_number", _S),
        ("name", _S),
        ("vat_number", _S),
        ("founded_date", _TS),
        ("legal_entity_code", _S),
        ("legal_org_code", _S),
        ("liquidation_date", _TS),
        ("employees", _I),
        ("type_code", _S),
        ("trading_name", _S),
        ("bill_format_code", _S),
        ("annual_consumption", T.DecimalType(18, 2)),
        ("self_service", _S),
        ("created_by", _S),
        ("created_on", _TS),
        ("modified_by", _S),
        ("modified_on", _TS),
    ),
    "mapping_details": _schema(
        ("map_id", _L),
        ("map_name", _S),
        ("custom1", _S),
        ("custom2", _S),
        ("custom3", _S),
        ("custom4", _S),
        ("custom5", _S),
    ),
    "workflow_status": _schema(
        ("object_id", _L),
        ("object_type_id", _I),
        ("node_id", _I),
        ("stage_id", _I),
        ("workflow_id", _I),
    ),
    "object_history": _schema(
        ("history_id", _L),
        ("object_id", _L),
        ("object_type_id", _I),
        ("history_type_id", _I),
        ("description", _S),
        ("changed_at", _TS),
    ),
    "export_log": _schema(
        ("entry_id", _L),
        ("map_id", _L),
        ("dataset", _S),
        ("row_count", _L),
        ("exported_at", _TS),
    ),
}

# Tables that arrive from the staging extracts, as opposed to conformed or report tables.
STAGING_TABLES = (
    "entity",
    "entity_identifier",
    "entity_attribute",
    "entity_name",
    "case_attribute",
    "ref_data",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a zone folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one zone table, with its declared schema if it has one (column pruning and filters reach the scan)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one zone folder.

    Each access returns the same lazily planned DataFrame, so a job that reads a table in
    several branches lets Spark reuse the scan (and its exchange) where plans coincide.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy of this accessor in which some tables are replaced by given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.tables_dir, merged)
