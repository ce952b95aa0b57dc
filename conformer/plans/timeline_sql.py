"""Reference SQL (DuckDB) for the outputs of ``timeline.py``."""

from conformer.plans.reports_sql import BUNDLE_SIZES, MAPPING_TYPE, REPORT_BUNDLE, STATUS_CHANGE_HISTORY, json_string

WORKFLOW_STATE_TIMELINE = f"""
WITH changes AS (
  SELECT object_id, changed_at, arg_max(struct_pack(s := to_status), history_id).s AS state
  FROM ({STATUS_CHANGE_HISTORY}) h WHERE changed_at IS NOT NULL GROUP BY object_id, changed_at
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w THEN 1 ELSE 0 END AS starts
  FROM changes WINDOW w AS (PARTITION BY object_id ORDER BY changed_at)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY object_id ORDER BY changed_at) AS interval_no FROM marked
), held AS (
  SELECT object_id, interval_no, min(changed_at) AS valid_from, any_value(state) AS state, count(*) AS changes
  FROM numbered GROUP BY object_id, interval_no
), closed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY object_id ORDER BY interval_no) AS valid_to FROM held
)
SELECT object_id, valid_from, valid_to, state,
       CAST(floor((epoch_us(valid_to) - epoch_us(valid_from)) / 1000000) AS BIGINT) AS seconds, changes
FROM closed
"""

REPORT_DATASET_DRIFT = f"""
WITH sizes AS (SELECT * FROM ({BUNDLE_SIZES}) b), now AS (
  SELECT map_id, 'history' AS dataset, history_rows AS current_rows FROM sizes
  UNION ALL SELECT map_id, 'workflow', workflow_rows FROM sizes
), before AS (
  SELECT map_id, dataset, row_count AS previous_rows FROM export_log WHERE row_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY map_id, dataset ORDER BY exported_at DESC NULLS LAST, entry_id DESC) = 1
)
SELECT map_id, dataset, previous_rows, current_rows, current_rows - previous_rows AS change,
       CASE WHEN previous_rows IS NULL THEN 'new' WHEN current_rows IS NULL THEN 'gone'
            WHEN current_rows > previous_rows THEN 'grown' WHEN current_rows < previous_rows THEN 'shrunk'
            ELSE 'same' END AS status
FROM now FULL JOIN before USING (map_id, dataset)
"""

_AS_OF = "TIMESTAMP '2024-07-01 00:00:00'"
_EARLIER = f"(SELECT * FROM object_history WHERE changed_at IS NULL OR changed_at <= {_AS_OF})"

# Later edits are undone by looking up, for each header field, what its first later edit replaced.
REPORT_AS_OF = f"""
WITH edits AS (
  SELECT object_id AS map_id, {json_string('description', 'field')} AS field,
         {json_string('description', 'old')} AS old, changed_at, history_id
  FROM object_history
  WHERE object_type_id = {MAPPING_TYPE} AND changed_at > {_AS_OF}
    AND history_type_id = (SELECT CAST(target_code AS INTEGER) FROM code_xref
                           WHERE domain = 'HistoryType' AND source_code = 'EDIT')
    AND CASE WHEN json_valid(description) AND json_type(description) = 'OBJECT'
             THEN json_type(description, '$.old') IN ('VARCHAR', 'NULL') END
), firsts AS (
  SELECT map_id, 'USER_DEFINED_FIELD' || right(field, 1) AS name, old
  FROM edits WHERE field IN ('custom1', 'custom2', 'custom3', 'custom4', 'custom5')
  QUALIFY row_number() OVER (PARTITION BY map_id, field ORDER BY changed_at, history_id) = 1
), entries AS (
  SELECT map_id, unnest(map_entries(parameters)) AS entry FROM ({REPORT_BUNDLE.replace('object_history', _EARLIER)}) b
), restored AS (
  SELECT e.map_id, map_from_entries(list({{'k': e.entry.key,
           'v': CASE WHEN f.map_id IS NULL THEN e.entry.value ELSE f.old END}})) AS parameters
  FROM entries e LEFT JOIN firsts f ON f.map_id = e.map_id AND f.name = e.entry.key GROUP BY e.map_id
)
SELECT b.map_id, r.parameters, b.history
FROM ({REPORT_BUNDLE.replace('object_history', _EARLIER)}) b JOIN restored r ON r.map_id = b.map_id
"""
