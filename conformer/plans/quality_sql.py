"""Reference SQL (DuckDB dialect) for the input checks and profiles, over views named after the tables."""

from conformer.plans.refresh_sql import (
    ATTRIBUTE_PIVOT,
    BUSINESS_CHANGES,
    DISTINCT_PROVIDERS,
    INSOLVENCY_DATES,
    LATEST_EFFECTIVE_ATTRIBUTES,
    LIVE_REGISTRATION_NUMBERS,
    NAME_PIVOT,
    PROVIDER_KEYS,
    TYPE_CODE_TRANSLATION,
)

PARTY_REGISTRY_CONFLICTS = """
SELECT party_id, count(*) AS keys, count(DISTINCT source_system) AS systems,
       count(*) FILTER (WHERE source_system IN (3, 4, 5)) AS allowed
FROM party GROUP BY party_id HAVING count(*) >= 2
"""

REGISTRY_ORPHANS = f"""
SELECT party_key, party_id, source_system FROM party p
WHERE NOT EXISTS (SELECT 1 FROM entity e WHERE e.entity_id = p.party_id)
  AND NOT EXISTS (SELECT 1 FROM ({PROVIDER_KEYS}) k WHERE k.provider_id = p.party_id)
"""

TARGET_WITHOUT_REGISTRY = """
SELECT party_key, source_system, name, modified_on FROM organisation o
WHERE NOT EXISTS (SELECT 1 FROM party p WHERE p.party_key = o.party_key)
"""

CROSSWALK_CONFLICTS = """
SELECT domain, source_system_name, source_code, count(DISTINCT target_code) AS targets,
       max(target_code) AS chosen
FROM code_xref GROUP BY 1, 2, 3 HAVING count(DISTINCT target_code) >= 2
"""

UNREGISTERED_BUSINESSES = """
SELECT e.entity_id,
       (SELECT count(*) FROM party p WHERE p.party_id = e.entity_id
          AND p.source_system NOT IN (3, 4, 5)) AS other_systems
FROM entity e
WHERE e.kind = 'B' AND e.deleted = false
  AND NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = e.entity_id AND p.source_system IN (3, 4, 5))
"""

UNRESOLVED_PROVIDERS = f"""
SELECT DISTINCT provider_id,
       starts_with(provider_id, ' ') OR ends_with(provider_id, ' ') AS padded
FROM ({DISTINCT_PROVIDERS}) d
WHERE NOT EXISTS (SELECT 1 FROM party p WHERE p.party_id = d.provider_id AND p.source_system IN (3, 4, 5))
"""

BUSINESSES_WITHOUT_REGISTRATION = f"""
SELECT b.party_key, b.entity_id,
       EXISTS (SELECT 1 FROM ({ATTRIBUTE_PIVOT}) ap WHERE ap.entity_id = b.entity_id) AS has_attributes,
       EXISTS (SELECT 1 FROM ({NAME_PIVOT}) np WHERE np.entity_id = b.entity_id) AS has_names
FROM ({BUSINESS_CHANGES}) b
WHERE NOT EXISTS (SELECT 1 FROM ({LIVE_REGISTRATION_NUMBERS}) r WHERE r.entity_id = b.entity_id)
"""

FUTURE_EFFECTIVE_ATTRIBUTES = f"""
SELECT entity_id, attr_type, effective_date, count(*) AS "rows"
FROM ({LATEST_EFFECTIVE_ATTRIBUTES}) l
WHERE effective_date > DATE '2025-01-02'
GROUP BY 1, 2, 3
"""

MULTIPLE_REGISTRATION_NUMBERS = f"""
SELECT r.entity_id, count(DISTINCT r.id_value) AS numbers, max(r.id_value) AS chosen
FROM ({LIVE_REGISTRATION_NUMBERS}) r
JOIN entity e ON e.entity_id = r.entity_id AND e.kind = 'B' AND e.deleted = false
GROUP BY r.entity_id HAVING count(DISTINCT r.id_value) >= 2
"""

MULTIPLE_INSOLVENCY_CASES = f"""
SELECT entity_id, cases, liquidation_date FROM ({INSOLVENCY_DATES}) i WHERE cases >= 2
"""

UNMAPPED_TYPE_CODES = f"""
SELECT source_code, count(DISTINCT entity_id) AS entities
FROM ({TYPE_CODE_TRANSLATION}) t WHERE targets = 0 GROUP BY source_code
"""

DELETED_LATEST_VERSIONS = """
SELECT g.entity_id, g.attr_type, g.latest_date, g.fallback_date FROM (
  SELECT entity_id, attr_type, max(effective_date) AS latest_date,
         max(effective_date) FILTER (WHERE deleted = false) AS fallback_date
  FROM entity_attribute
  WHERE attr_type IN ('CM-VATRN', 'CM-NOEMP', 'CM-EPMTY', 'CM-SIC')
  GROUP BY entity_id, attr_type
) g
WHERE EXISTS (SELECT 1 FROM entity_attribute a
              WHERE a.entity_id = g.entity_id AND a.attr_type = g.attr_type
                AND a.effective_date = g.latest_date AND a.deleted = true)
  AND (g.fallback_date IS NULL OR g.fallback_date < g.latest_date)
"""


def _blank(c: str) -> str:
    return f"coalesce(trim({c}, ' '), '') = ''"


ATTRIBUTE_TYPE_PROFILE = f"""
SELECT attr_type, count(*) AS "rows",
       count(*) FILTER (WHERE deleted = false) AS live,
       count(*) FILTER (WHERE deleted = true) AS deleted,
       count(*) FILTER (WHERE deleted IS NULL) AS null_flag,
       count(*) FILTER (WHERE {_blank('free_value')} AND {_blank('coded_value')} AND {_blank('fk_value')}) AS blank,
       count(DISTINCT entity_id) AS entities,
       max(modified_on) AS latest_modified_on
FROM entity_attribute GROUP BY attr_type
"""

STAGING_CHANGE_VOLUME = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(modified_on AS DATE) AS day, count(*) AS "rows",
       count(*) FILTER (WHERE deleted = true) AS deleted
FROM {t} GROUP BY 2"""
    for t in ("entity", "entity_attribute", "ref_data")
)


def _extra_rows(table: str) -> str:
    return f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))"


STAGING_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT count(*) FROM (SELECT *, count(*) AS _n FROM {t} GROUP BY ALL) g WHERE _n >= 2) AS groups,
       {_extra_rows(t)} AS extra_rows"""
    for t in (
        "entity_identifier", "entity_attribute", "entity_name", "case_attribute",
        "ref_data", "code_xref", "mapping_details", "workflow_status",
    )
)

_QUALITY_CHECKS = {
    "entity": {
        "null_kind": "kind IS NULL",
        "odd_kind": "kind IS NOT NULL AND kind NOT IN ('B', 'P')",
        "null_modified_on": "modified_on IS NULL",
    },
    "entity_identifier": {"odd_id_type": "id_type NOT IN ('COREG', 'VATREG', 'DUNS')"},
    "entity_attribute": {
        "null_modified_on": "modified_on IS NULL",
        "future_effective": "effective_date > DATE '2025-01-02'",
        "blank_value": (
            f"(attr_type = 'CM-VATRN' AND {_blank('free_value')}) OR "
            f"(attr_type = 'CM-NOEMP' AND {_blank('free_value')}) OR "
            f"(attr_type = 'CM-EPMTY' AND {_blank('coded_value')}) OR "
            f"(attr_type = 'CM-SIC' AND {_blank('fk_value')})"
        ),
    },
    "entity_name": {"null_name_type": "name_type IS NULL"},
    "case_attribute": {"null_case_deleted": "case_deleted IS NULL", "null_seq": "seq IS NULL"},
    "ref_data": {"no_separator": "strpos(field_code, '|') = 0", "null_modified_on": "modified_on IS NULL"},
}

STAGING_QUALITY_REPORT = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'null_deleted' AS \"check\", "
        f"(SELECT count(*) FROM {t} WHERE deleted IS NULL) AS \"rows\"\n"
        f"UNION ALL SELECT '{t}', 'repeated_rows', {_extra_rows(t)}"
        for t in _QUALITY_CHECKS
    ]
    + [
        f"SELECT '{t}', '{name}', (SELECT count(*) FROM {t} WHERE {cond})"
        for t, checks in _QUALITY_CHECKS.items()
        for name, cond in checks.items()
    ]
)

PROVIDER_ROLE_MATRIX = f"""
SELECT provider_id, role, count(*) AS "rows",
       count(*) FILTER (WHERE deleted = false) AS live,
       count(*) FILTER (WHERE deleted = true) AS deleted,
       count(DISTINCT description) AS descriptions,
       max(modified_on) AS latest_modified_on
FROM ({PROVIDER_KEYS}) k
GROUP BY provider_id, role
"""

ORGANISATIONS_DELETED_AT_SOURCE = f"""
WITH providers AS (
  SELECT provider_id, bool_and(coalesce(deleted, false)) AS gone, max(modified_on) AS modified_on
  FROM ({PROVIDER_KEYS}) k GROUP BY provider_id
)
SELECT o.party_key, o.source_system, p.party_id,
       CASE WHEN e.entity_id IS NOT NULL THEN 'entity' ELSE 'provider' END AS origin, o.name,
       CASE WHEN e.entity_id IS NOT NULL THEN e.modified_on ELSE r.modified_on END AS deleted_on
FROM organisation o JOIN party p USING (party_key)
LEFT JOIN entity e ON e.entity_id = p.party_id
LEFT JOIN providers r ON r.provider_id = p.party_id
WHERE e.deleted OR (e.entity_id IS NULL AND r.gone)
"""
