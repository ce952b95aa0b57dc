"""Reference SQL (DuckDB dialect) for the long-form catalog datasets.

``row_json`` formatting is open, so the SQL returns the row's values as separate columns
(``c1`` ...) for a comparison of parsed JSON rather than of text.
"""

from conformer.plans.reports_sql import MAPPING_TYPE
from conformer.sources.tables import SCHEMAS

CATALOG_HISTORY = f"""
SELECT object_id AS map_id, 'history' AS dataset,
       row_number() OVER (PARTITION BY object_id ORDER BY history_id) AS ordinal,
       history_id, history_type_id, description, changed_at
FROM object_history h
WHERE object_type_id = {MAPPING_TYPE}
  AND object_id IN (SELECT map_id FROM mapping_details)
"""

CATALOG_WORKFLOW = f"""
SELECT object_id AS map_id, 'workflow' AS dataset,
       row_number() OVER (PARTITION BY object_id
                          ORDER BY node_id, stage_id NULLS FIRST, workflow_id) AS ordinal,
       node_id, stage_id, workflow_id
FROM workflow_status w
WHERE object_type_id = {MAPPING_TYPE}
  AND object_id IN (SELECT map_id FROM mapping_details)
"""

# Per dataset of the standard dossier: its table and the natural id of a row.
_DOSSIER_TABLES = {
    "identifiers": ("entity_identifier", "entity_id"),
    "names": ("entity_name", "entity_id"),
    "attributes": ("entity_attribute", "entity_id"),
    "cases": ("case_attribute", "entity_id"),
    "provider": ("ref_data", "CASE WHEN contains(field_code, '|') THEN substring(field_code, strpos(field_code, '|') + 1) ELSE field_code END"),
}

DOSSIER = {
    name: f"""
SELECT party_key, row_number() OVER (PARTITION BY party_key ORDER BY {', '.join(f'r.{c} NULLS FIRST' for c in SCHEMAS[table].names)}) AS ordinal, r.*
FROM party JOIN (SELECT * FROM {table}) r ON {natural_id} = party_id
"""
    for name, (table, natural_id) in _DOSSIER_TABLES.items()
}
