"""Reference SQL (DuckDB dialect) for registrations and loads, over views named after the tables."""

from conformer.plans.refresh_sql import DATA_ROLE_PROVIDERS, ORGANISATION_CHANGE_SET, RUN_TS, SINCE

PARTY_REGISTRATION = f"""
SELECT party_id,
       (SELECT coalesce(max(party_key), 0) FROM party) + row_number() OVER (ORDER BY party_id) AS party_key,
       3 AS source_system, origin
FROM (
  SELECT party_id, min(origin) AS origin
  FROM (SELECT entity_id AS party_id, 'business' AS origin FROM entity WHERE kind = 'B' AND deleted = false
        UNION ALL
        SELECT provider_id, 'provider' FROM ({DATA_ROLE_PROVIDERS}) d) ids
  WHERE party_id != '' AND NOT starts_with(party_id, ' ') AND NOT ends_with(party_id, ' ')
  GROUP BY party_id
) i
WHERE NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = i.party_id AND p.source_system IN (3, 4, 5))
"""

# The change set of a refresh without its two time conditions.
ALL_CHANGES = ORGANISATION_CHANGE_SET.replace(
    f"WHERE emod >= {SINCE} OR (has_reg AND latest_modified_on >= {SINCE})", ""
).replace(f"WHERE modified_on >= {SINCE}", "")

ORGANISATION_LOAD = f"""
SELECT * FROM organisation
UNION ALL BY NAME
SELECT party_key, 3 AS source_system, registration_number, name, trading_name, liquidation_date,
       CASE WHEN vat_op = 'set' THEN vat_number END AS vat_number,
       CASE WHEN employees_op = 'set' THEN employees END AS employees,
       CASE WHEN type_op = 'set' THEN type_code END AS type_code,
       'T' AS self_service, 'load' AS created_by, {RUN_TS} AS created_on,
       'load' AS modified_by, {RUN_TS} AS modified_on
FROM ({ALL_CHANGES}) c
WHERE party_key NOT IN (SELECT party_key FROM organisation WHERE source_system = 3)
"""
