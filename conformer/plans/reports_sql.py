"""Reference SQL (DuckDB dialect) for the report outputs, over views named after the tables.

Latest rows are picked with ``row_number`` and payloads read with DuckDB's JSON functions, so
the SQL is independent of the Spark plans (aggregates of structs, VARIANT parsing) it checks.
"""

MAPPING_TYPE = (
    "(SELECT CAST(target_code AS INTEGER) FROM code_xref "
    "WHERE domain = 'ObjectType' AND source_code = 'MM_MAPPING')"
)
STATUS_TYPE = (
    "(SELECT CAST(target_code AS INTEGER) FROM code_xref "
    "WHERE domain = 'HistoryType' AND source_code = 'STATUSCHANGE')"
)


def json_string(col: str, key: str) -> str:
    """String value of a top-level key when the text is one JSON object, else NULL."""
    return (
        f"CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
        f"AND json_type({col}, '$.{key}') = 'VARCHAR' "
        f"THEN json_extract_string({col}, '$.{key}') END"
    )


STAGE_DEFINED = (
    "CAST(ws.stage_id AS VARCHAR) IN (SELECT source_code FROM code_xref WHERE domain = 'WorkflowStage')"
)
WORKFLOW_DEFINED = (
    "CAST(ws.workflow_id AS VARCHAR) IN (SELECT source_code FROM code_xref WHERE domain = 'Workflow')"
)

VALID_WORKFLOW_OBJECTS = f"""
SELECT ws.object_id, ws.object_type_id, ws.node_id, ws.stage_id, ws.workflow_id
FROM workflow_status ws
WHERE ws.stage_id IS NOT NULL AND {STAGE_DEFINED} AND {WORKFLOW_DEFINED}
"""

INVALID_WORKFLOW_POSITIONS = f"""
SELECT ws.object_id, ws.object_type_id, ws.node_id, ws.stage_id, ws.workflow_id,
       CASE WHEN ws.stage_id IS NULL THEN 'no_stage'
            WHEN NOT {STAGE_DEFINED} THEN 'undefined_stage'
            ELSE 'undefined_workflow' END AS reason
FROM workflow_status ws
WHERE NOT (ws.stage_id IS NOT NULL AND {STAGE_DEFINED} AND {WORKFLOW_DEFINED})
"""

STATUS_ROWS = f"""
SELECT * FROM object_history
WHERE object_type_id = {MAPPING_TYPE} AND history_type_id = {STATUS_TYPE}
"""

STATUS_CHANGE_HISTORY = f"""
SELECT history_id, object_id, changed_at,
       {json_string('description', 'toStatus')} AS to_status,
       {json_string('description', 'fromNode')} AS from_node
FROM ({STATUS_ROWS}) s
"""

LATEST_STATUS_CHANGE = f"""
SELECT history_id, object_id, changed_at, to_status, from_node FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id
                               ORDER BY changed_at DESC NULLS LAST, history_id DESC) AS rn
  FROM ({STATUS_CHANGE_HISTORY}) s
) r WHERE rn = 1
"""

STATUS_TRANSITION_COUNTS = f"""
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, from_node, to_status,
       count(*) AS changes, count(DISTINCT object_id) AS objects
FROM ({STATUS_CHANGE_HISTORY}) s
WHERE changed_at IS NOT NULL
GROUP BY 1, 2, 3
"""

MALFORMED_HISTORY_PAYLOADS = f"""
SELECT history_id, object_id,
       CASE WHEN description IS NULL THEN 'null'
            WHEN NOT json_valid(description) THEN 'not_json'
            WHEN json_type(description) <> 'OBJECT' THEN 'not_json'
            ELSE 'no_status' END AS reason
FROM ({STATUS_ROWS}) s
WHERE ({json_string('description', 'toStatus')}) IS NULL
"""

HISTORY_LATE_ROWS = """
SELECT h.history_id, h.object_id, h.object_type_id,
       CAST(floor((epoch_us(max(p.changed_at)) - epoch_us(h.changed_at)) / 1000000) AS BIGINT)
         AS lag_seconds
FROM object_history h
JOIN object_history p
  ON p.object_id = h.object_id AND p.object_type_id = h.object_type_id
 AND p.history_id < h.history_id AND p.changed_at > h.changed_at
GROUP BY h.history_id, h.object_id, h.object_type_id, h.changed_at
"""

WORKFLOW_STATE = f"""
SELECT object_id AS map_id, history_id, {json_string('description', 'toStatus')} AS workflow_state
FROM (
  SELECT h.*, row_number() OVER (PARTITION BY h.object_id
                                 ORDER BY h.changed_at DESC NULLS LAST, h.history_id DESC) AS rn
  FROM ({STATUS_ROWS}) h
  WHERE h.object_id IN (SELECT map_id FROM mapping_details)
    AND EXISTS (SELECT 1 FROM ({VALID_WORKFLOW_OBJECTS}) v
                WHERE v.object_id = h.object_id AND v.object_type_id = h.object_type_id)
) r WHERE rn = 1
"""

MAPPING_STATE_SUMMARY = f"""
SELECT ws.workflow_state, ws.map_id IS NOT NULL AS has_state, count(*) AS mappings
FROM (SELECT DISTINCT map_id FROM mapping_details) s
LEFT JOIN ({WORKFLOW_STATE}) ws ON ws.map_id = s.map_id
GROUP BY 1, 2
"""

MAPPING_STATE_GAPS = f"""
SELECT s.map_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM workflow_status w
                             WHERE w.object_id = s.map_id AND w.object_type_id = {MAPPING_TYPE})
              THEN 'no_status'
            WHEN NOT EXISTS (SELECT 1 FROM ({VALID_WORKFLOW_OBJECTS}) v
                             WHERE v.object_id = s.map_id AND v.object_type_id = {MAPPING_TYPE})
              THEN 'undefined_workflow'
            WHEN NOT EXISTS (SELECT 1 FROM ({STATUS_ROWS}) h WHERE h.object_id = s.map_id)
              THEN 'no_status_change'
       END AS reason
FROM (SELECT DISTINCT map_id FROM mapping_details) s
WHERE s.map_id NOT IN (SELECT map_id FROM ({WORKFLOW_STATE}) ws)
"""

REPORT_HEADER = """
SELECT map_id, custom1 AS user_defined_field1, custom2 AS user_defined_field2,
       custom3 AS user_defined_field3, custom4 AS user_defined_field4,
       custom5 AS user_defined_field5
FROM (
  SELECT *, row_number() OVER (PARTITION BY map_id
                               ORDER BY custom1 DESC NULLS LAST, custom2 DESC NULLS LAST,
                                        custom3 DESC NULLS LAST, custom4 DESC NULLS LAST,
                                        custom5 DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT map_id, custom1, custom2, custom3, custom4, custom5 FROM mapping_details) d
) r WHERE rn = 1
"""

_FIXED_KEYS = (
    "'MAPID', 'SUBREPORT_DIR', 'LICENSEDTO', 'FOOTER', 'USER_DEFINED_FIELD1', "
    "'USER_DEFINED_FIELD2', 'USER_DEFINED_FIELD3', 'USER_DEFINED_FIELD4', 'USER_DEFINED_FIELD5'"
)
_FIXED_VALUES = (
    "CAST(s.map_id AS VARCHAR), '/reports/sub/', 'LICENSEE', 'FOOTER', hd.user_defined_field1, "
    "hd.user_defined_field2, hd.user_defined_field3, hd.user_defined_field4, hd.user_defined_field5"
)

REPORT_PARAMETERS = f"""
SELECT s.map_id,
       CASE WHEN ws.map_id IS NULL
            THEN MAP([{_FIXED_KEYS}], [{_FIXED_VALUES}])
            ELSE MAP([{_FIXED_KEYS}, 'WORKFLOW_STATE'], [{_FIXED_VALUES}, ws.workflow_state])
       END AS parameters
FROM (SELECT DISTINCT map_id FROM mapping_details) s
LEFT JOIN ({REPORT_HEADER}) hd ON hd.map_id = s.map_id
LEFT JOIN ({WORKFLOW_STATE}) ws ON ws.map_id = s.map_id
"""

REPORT_BUNDLE = f"""
SELECT rp.map_id, rp.parameters,
       CASE WHEN h.history IS NULL THEN [] ELSE h.history END AS history,
       CASE WHEN w.workflow IS NULL THEN [] ELSE w.workflow END AS workflow
FROM ({REPORT_PARAMETERS}) rp
LEFT JOIN (
  SELECT object_id AS map_id,
         list({{'history_id': history_id, 'history_type_id': history_type_id,
                'description': description, 'changed_at': changed_at}} ORDER BY history_id) AS history
  FROM object_history WHERE object_type_id = {MAPPING_TYPE} GROUP BY object_id) h
  ON h.map_id = rp.map_id
LEFT JOIN (
  SELECT object_id AS map_id,
         list({{'node_id': node_id, 'stage_id': stage_id, 'workflow_id': workflow_id}}
              ORDER BY node_id, stage_id NULLS FIRST, workflow_id) AS workflow
  FROM workflow_status WHERE object_type_id = {MAPPING_TYPE} GROUP BY object_id) w
  ON w.map_id = rp.map_id
"""

MAPPING_REPORT_FOR_ID = f"""
SELECT * FROM ({REPORT_BUNDLE}) b WHERE map_id = 1
"""

BUNDLE_SIZES = f"""
SELECT s.map_id,
       coalesce(h.n, 0) AS history_rows,
       coalesce(w.n, 0) AS workflow_rows,
       coalesce(h.bytes, 0) AS history_bytes
FROM (SELECT DISTINCT map_id FROM mapping_details) s
LEFT JOIN (SELECT object_id, count(*) AS n, CAST(sum(strlen(description)) AS BIGINT) AS bytes
           FROM object_history WHERE object_type_id = {MAPPING_TYPE} GROUP BY object_id) h
  ON h.object_id = s.map_id
LEFT JOIN (SELECT object_id, count(*) AS n
           FROM workflow_status WHERE object_type_id = {MAPPING_TYPE} GROUP BY object_id) w
  ON w.object_id = s.map_id
"""


def _distinct_with_null(c: str) -> str:
    return f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"


_FIELDS = ("map_name", "custom1", "custom2", "custom3", "custom4", "custom5")

MAPPING_HEADER_CONFLICTS = f"""
SELECT map_id, versions,
       list_filter([{', '.join(f"CASE WHEN n_{c} > 1 THEN '{c}' END" for c in _FIELDS)}],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM (
  SELECT map_id, count(*) AS versions,
         {', '.join(f'{_distinct_with_null(c)} AS n_{c}' for c in _FIELDS)}
  FROM (SELECT DISTINCT * FROM mapping_details) d
  GROUP BY map_id
) g
WHERE versions >= 2
"""

# Status rows of an export with the default renderer: every document is written.
REPORT_EXPORT = """
SELECT map_id,
       CAST(map_id AS VARCHAR) || '_' || regexp_replace(max(map_name), '[^A-Za-z0-9._-]', '_', 'g') || '.json'
         AS document_name,
       'ok' AS status, CAST(NULL AS VARCHAR) AS message
FROM mapping_details
GROUP BY map_id
"""
