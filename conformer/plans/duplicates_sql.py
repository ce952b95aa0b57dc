"""Reference SQL (DuckDB dialect) for businesses recorded several times, over views named after the tables."""

from conformer.plans.refresh_sql import ATTRIBUTE_PIVOT

DUPLICATE_BUSINESSES = f"""
WITH RECURSIVE numbers AS (
  SELECT DISTINCT entity_id, kind,
         translate(replace(number, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS number
  FROM (SELECT entity_id, id_type AS kind, id_value AS number FROM entity_identifier
        WHERE deleted = false AND id_type IN ('COREG', 'VATREG', 'DUNS')
        UNION ALL
        SELECT entity_id, 'VATREG', vat_value FROM ({ATTRIBUTE_PIVOT}) p) n
  WHERE length(replace(number, ' ', '')) >= 6
    AND entity_id IN (SELECT entity_id FROM entity WHERE kind = 'B' AND deleted = false)
),
links AS (
  SELECT DISTINCT a.entity_id AS one, b.entity_id AS other
  FROM numbers a JOIN numbers b ON a.kind = b.kind AND a.number = b.number AND a.entity_id <> b.entity_id
),
reached AS (
  SELECT one AS entity_id, one AS other FROM links
  UNION
  SELECT r.entity_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT entity_id, min(other) AS group_id, count(*) AS members FROM reached GROUP BY entity_id
"""
