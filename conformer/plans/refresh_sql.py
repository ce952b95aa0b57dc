"""Reference SQL (DuckDB dialect) for the refresh outputs, over views named after the tables.

Each constant states what one output holds, for the standard run window (since
2024-10-01 00:00:00, run 2025-01-02 00:00:00, task 'refresh').  Latest versions are written as
self-joins on grouped maxima and the change-set pick with ``row_number``, so the SQL shares no
strategy with the Spark plans it checks.
"""

SINCE = "TIMESTAMP '2024-10-01 00:00:00'"
RUN_TS = "TIMESTAMP '2025-01-02 00:00:00'"
TASK = "'refresh'"

PROVIDER_KEYS = """
SELECT field_code,
       CASE WHEN strpos(field_code, '|') = 0 THEN ''
            ELSE substring(field_code, 1, strpos(field_code, '|') - 1) END AS role,
       CASE WHEN strpos(field_code, '|') = 0 THEN field_code
            ELSE substring(field_code, strpos(field_code, '|') + 1, length(field_code)) END AS provider_id,
       description, modified_on, deleted
FROM ref_data
"""

DATA_ROLE_PROVIDERS = f"""
SELECT * FROM ({PROVIDER_KEYS}) pk
WHERE role IN ('CM-DATAC', 'CM-DATAA', 'CM-MTROP')
  AND NOT starts_with(provider_id, 'ZZ')
  AND deleted = false
"""

DISTINCT_PROVIDERS = f"""
SELECT provider_id, description, count(DISTINCT role) AS roles
FROM ({DATA_ROLE_PROVIDERS}) d
WHERE modified_on >= {SINCE}
GROUP BY provider_id, description
"""

PROVIDER_CHANGES = f"""
SELECT DISTINCT p.party_key, dp.provider_id, 3 AS source_system, dp.description AS name
FROM ({DISTINCT_PROVIDERS}) dp
JOIN party p ON p.party_id = dp.provider_id AND p.source_system IN (3, 4, 5)
"""

LIVE_REGISTRATION_NUMBERS = """
SELECT entity_id, id_value, count(*) AS "rows"
FROM entity_identifier
WHERE id_type = 'COREG' AND deleted = false
GROUP BY entity_id, id_value
"""

BUSINESS_PARTY_KEYS = """
SELECT e.entity_id, p.party_key, p.source_system
FROM entity e
JOIN party p ON p.party_id = e.entity_id AND p.source_system IN (3, 4, 5)
WHERE e.kind = 'B' AND e.deleted = false
"""

LATEST_EFFECTIVE_ATTRIBUTES = """
SELECT a.*
FROM entity_attribute a
JOIN (SELECT entity_id, attr_type, max(effective_date) AS d
      FROM entity_attribute
      WHERE deleted = false AND attr_type IN ('CM-VATRN', 'CM-NOEMP', 'CM-EPMTY', 'CM-SIC')
      GROUP BY entity_id, attr_type) m
  ON a.entity_id = m.entity_id AND a.attr_type = m.attr_type AND a.effective_date = m.d
"""


def _tristate(name: str, attr_type: str, value_col: str) -> str:
    of_type = f"attr_type = '{attr_type}'"
    value = f"nullif(trim({value_col}), '')"
    op = f"""CASE
      WHEN count(CASE WHEN {of_type} AND deleted IS NOT NULL THEN 1 END) = 0 THEN 'keep'
      WHEN count(CASE WHEN {of_type} AND deleted = true THEN 1 END) > 0 THEN 'clear'
      WHEN count(CASE WHEN {of_type} AND deleted = false AND {value} IS NULL THEN 1 END) > 0 THEN 'clear'
      ELSE 'set' END"""
    val = f"max(CASE WHEN {of_type} AND deleted = false THEN {value} END)"
    return f"{op} AS {name}_op, CASE WHEN ({op}) = 'set' THEN {val} END AS {name}_value"


ATTRIBUTE_PIVOT = f"""
SELECT entity_id,
       {_tristate('vat', 'CM-VATRN', 'free_value')},
       {_tristate('employees', 'CM-NOEMP', 'free_value')},
       {_tristate('type', 'CM-EPMTY', 'coded_value')},
       {_tristate('sic', 'CM-SIC', 'fk_value')},
       max(modified_on) AS latest_modified_on
FROM ({LATEST_EFFECTIVE_ATTRIBUTES}) l
GROUP BY entity_id
"""

NAME_PIVOT = """
SELECT entity_id,
       max(CASE WHEN name_type IS NOT NULL AND name_type <> 'DBA' THEN name END) AS name,
       max(CASE WHEN name_type = 'DBA' THEN name END) AS trading_name
FROM entity_name
WHERE deleted = false
GROUP BY entity_id
"""

TYPE_CODE_TRANSLATION = f"""
SELECT ap.entity_id, ap.type_value AS source_code,
       max(x.target_code) AS target_code, count(DISTINCT x.target_code) AS targets
FROM ({ATTRIBUTE_PIVOT}) ap
LEFT JOIN (SELECT source_code, target_code FROM code_xref
           WHERE domain = 'OrganisationTypeCode' AND source_system_name = 'STAGING') x
  ON x.source_code = ap.type_value
WHERE ap.type_op = 'set'
GROUP BY ap.entity_id, ap.type_value
"""

LATEST_CASE_SEQUENCE = """
SELECT c.*
FROM case_attribute c
JOIN (SELECT case_id, attr_type, max(seq) AS s
      FROM case_attribute
      WHERE deleted = false AND seq IS NOT NULL
      GROUP BY case_id, attr_type) m
  ON c.case_id = m.case_id AND c.attr_type = m.attr_type AND c.seq = m.s
WHERE c.deleted = false
"""

INSOLVENCY_DATE_ROWS = f"""
SELECT lc.entity_id, lc.case_id, dr.free_value,
       CASE WHEN regexp_full_match(trim(dr.free_value), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(TRY_CAST(trim(dr.free_value) AS DATE) AS TIMESTAMP) END AS parsed_date
FROM (SELECT DISTINCT entity_id, case_id FROM case_attribute
      WHERE case_type = 'CM-INSOLVNCY' AND case_deleted = false) lc
LEFT JOIN (SELECT case_id, free_value FROM ({LATEST_CASE_SEQUENCE}) s
           WHERE attr_type = 'CM-INSDT') dr
  ON dr.case_id = lc.case_id
"""

INSOLVENCY_DATES = f"""
SELECT entity_id, max(parsed_date) AS liquidation_date, count(DISTINCT case_id) AS cases
FROM ({INSOLVENCY_DATE_ROWS}) r
GROUP BY entity_id
"""

BUSINESS_ROWS = f"""
SELECT party_key, entity_id, 3 AS source_system,
       CASE WHEN has_reg THEN registration_number END AS registration_number,
       CASE WHEN has_reg THEN name END AS name,
       CASE WHEN has_reg THEN trading_name END AS trading_name,
       CASE WHEN has_reg THEN vat_op END AS vat_op,
       CASE WHEN has_reg THEN vat_value END AS vat_number,
       CASE WHEN has_reg THEN employees_op END AS employees_op,
       CASE WHEN has_reg AND employees_op = 'set'
             AND regexp_full_match(employees_value, '[+-]?[0-9]+')
            THEN TRY_CAST(employees_value AS INTEGER) END AS employees,
       CASE WHEN has_reg THEN type_op END AS type_op,
       CASE WHEN has_reg AND type_op = 'set' THEN target_code END AS type_code,
       liquidation_date,
       CASE WHEN has_reg AND employees_op = 'set' THEN employees_value END AS employees_raw
FROM (
  SELECT bk.party_key, bk.entity_id, bk.emod,
         reg.entity_id IS NOT NULL AS has_reg, reg.registration_number,
         ap.vat_op, ap.vat_value, ap.employees_op, ap.employees_value, ap.type_op,
         ap.latest_modified_on, np.name, np.trading_name, tt.target_code, ins.liquidation_date
  FROM (SELECT e.entity_id, e.modified_on AS emod, p.party_key
        FROM entity e JOIN party p ON p.party_id = e.entity_id AND p.source_system IN (3, 4, 5)
        WHERE e.kind = 'B' AND e.deleted = false) bk
  LEFT JOIN (SELECT entity_id, max(id_value) AS registration_number
             FROM ({LIVE_REGISTRATION_NUMBERS}) r GROUP BY entity_id) reg
    ON reg.entity_id = bk.entity_id
  LEFT JOIN ({ATTRIBUTE_PIVOT}) ap ON ap.entity_id = bk.entity_id
  LEFT JOIN ({NAME_PIVOT}) np ON np.entity_id = bk.entity_id
  LEFT JOIN ({TYPE_CODE_TRANSLATION}) tt ON tt.entity_id = bk.entity_id
  LEFT JOIN ({INSOLVENCY_DATES}) ins ON ins.entity_id = bk.entity_id
) j
WHERE emod >= {SINCE} OR (has_reg AND latest_modified_on >= {SINCE})
"""

BUSINESS_CHANGES = f"""
SELECT party_key, entity_id, source_system, registration_number, name, trading_name,
       vat_op, vat_number, employees_op, employees, type_op, type_code, liquidation_date
FROM ({BUSINESS_ROWS}) b
"""

REJECTED_VALUES = f"""
SELECT DISTINCT party_key, entity_id, 'employees' AS column_name, employees_raw AS raw_value
FROM ({BUSINESS_ROWS}) b
WHERE employees_raw IS NOT NULL AND employees IS NULL
UNION
SELECT DISTINCT b.party_key, b.entity_id, 'liquidation_date' AS column_name, r.free_value AS raw_value
FROM ({BUSINESS_ROWS}) b
JOIN ({INSOLVENCY_DATE_ROWS}) r ON r.entity_id = b.entity_id
WHERE r.free_value IS NOT NULL AND r.parsed_date IS NULL
"""

CHANGED_BUSINESSES = f"""
SELECT entity_id, entity_changed, attribute_changed FROM (
  SELECT e.entity_id,
         coalesce(e.modified_on >= {SINCE}, false) AS entity_changed,
         coalesce(reg.entity_id IS NOT NULL AND ap.latest_modified_on >= {SINCE}, false) AS attribute_changed
  FROM entity e
  LEFT JOIN (SELECT DISTINCT entity_id FROM ({LIVE_REGISTRATION_NUMBERS}) r) reg ON reg.entity_id = e.entity_id
  LEFT JOIN ({ATTRIBUTE_PIVOT}) ap ON ap.entity_id = e.entity_id
  WHERE e.kind = 'B' AND e.deleted = false
    AND EXISTS (SELECT 1 FROM party p WHERE p.party_id = e.entity_id AND p.source_system IN (3, 4, 5))
) c
WHERE entity_changed OR attribute_changed
"""

ORGANISATION_CHANGE_SET = f"""
SELECT party_key, source_system, origin, registration_number, name, trading_name,
       vat_op, vat_number, employees_op, employees, type_op, type_code, liquidation_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY party_key
           ORDER BY CASE WHEN origin = 'business' THEN 0 ELSE 1 END,
                    liquidation_date DESC NULLS LAST, registration_number DESC NULLS LAST,
                    name DESC NULLS LAST, type_code DESC NULLS LAST) AS rn
  FROM (
    SELECT DISTINCT * FROM (
      SELECT party_key, source_system, 'business' AS origin, registration_number, name,
             trading_name, vat_op, vat_number, employees_op, employees, type_op, type_code,
             liquidation_date
      FROM ({BUSINESS_CHANGES}) b
      UNION ALL
      SELECT party_key, source_system, 'provider', NULL::VARCHAR, name, NULL::VARCHAR,
             NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR,
             NULL::VARCHAR, NULL::TIMESTAMP
      FROM ({PROVIDER_CHANGES}) p
    ) u
  ) d
) r
WHERE rn = 1
"""


def _refreshed(matched: str = "cs.party_key IS NOT NULL") -> str:
    def tri(col: str, op: str) -> str:
        return (
            f"CASE WHEN NOT ({matched}) THEN o.{col} WHEN cs.{op} = 'set' THEN cs.{col} "
            f"WHEN cs.{op} = 'keep' THEN o.{col} END AS {col}"
        )

    def over(col: str) -> str:
        return f"CASE WHEN {matched} THEN cs.{col} ELSE o.{col} END AS {col}"

    def erase(col: str) -> str:
        return f"CASE WHEN {matched} THEN NULL ELSE o.{col} END AS {col}"

    return f"""
SELECT o.party_key, o.source_system,
       {over('registration_number')}, {over('name')}, {tri('vat_number', 'vat_op')},
       {erase('founded_date')}, {erase('legal_entity_code')}, {erase('legal_org_code')},
       {over('liquidation_date')}, {tri('employees', 'employees_op')},
       {tri('type_code', 'type_op')}, {over('trading_name')}, {erase('bill_format_code')},
       {erase('annual_consumption')},
       CASE WHEN {matched} THEN 'T' ELSE o.self_service END AS self_service,
       o.created_by, o.created_on,
       CASE WHEN {matched} THEN {TASK} ELSE o.modified_by END AS modified_by,
       CASE WHEN {matched} THEN {RUN_TS} ELSE o.modified_on END AS modified_on,
       {matched} AS matched
FROM organisation o
LEFT JOIN ({ORGANISATION_CHANGE_SET}) cs
  ON cs.party_key = o.party_key AND cs.source_system = o.source_system
"""


REFRESHED = _refreshed()

ORGANISATION_REFRESH = f"""
SELECT * EXCLUDE (matched) FROM ({REFRESHED}) r
"""

UNMATCHED_CHANGES = f"""
SELECT cs.party_key, cs.origin,
       EXISTS (SELECT 1 FROM organisation o WHERE o.party_key = cs.party_key AND o.source_system <> 3)
         AS has_other_system
FROM ({ORGANISATION_CHANGE_SET}) cs
WHERE NOT EXISTS (SELECT 1 FROM organisation o WHERE o.party_key = cs.party_key AND o.source_system = 3)
"""

_AUDITED = (
    ("registration_number", "text"),
    ("name", "text"),
    ("vat_number", "text"),
    ("founded_date", "ts"),
    ("legal_entity_code", "text"),
    ("legal_org_code", "text"),
    ("liquidation_date", "ts"),
    ("employees", "text"),
    ("type_code", "text"),
    ("trading_name", "text"),
    ("bill_format_code", "text"),
    ("annual_consumption", "text"),
    ("self_service", "text"),
)


def _audit_text(expr: str, kind: str) -> str:
    if kind == "ts":
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({expr} AS VARCHAR)"


REFRESH_COLUMN_CHANGES = "\nUNION ALL\n".join(
    f"""SELECT o.party_key, o.source_system, '{c}' AS column_name,
       {_audit_text('o.' + c, k)} AS old_value, {_audit_text('r.' + c, k)} AS new_value
FROM organisation o JOIN ({REFRESHED}) r
  ON r.party_key = o.party_key AND r.source_system = o.source_system
WHERE r.matched AND o.{c} IS DISTINCT FROM r.{c}"""
    for c, k in _AUDITED
)


def _op_counts() -> str:
    parts = []
    for name in ("vat", "employees", "type"):
        for state in ("set", "clear", "keep"):
            parts.append(f"SELECT '{name}_{state}' AS measure, count(*) FILTER (WHERE cs.{name}_op = '{state}') AS value FROM matched_cs cs")
        parts.append(f"SELECT '{name}_none', count(*) FILTER (WHERE cs.{name}_op IS NULL) FROM matched_cs cs")
    return "\nUNION ALL\n".join(parts)


REFRESH_RUN_SUMMARY = f"""
WITH cs_all AS ({ORGANISATION_CHANGE_SET}),
matched_cs AS (
  SELECT cs.* FROM organisation o
  JOIN cs_all cs ON cs.party_key = o.party_key AND cs.source_system = o.source_system
)
SELECT 'business_rows' AS measure, count(*) FILTER (WHERE origin = 'business') AS value FROM cs_all
UNION ALL SELECT 'provider_rows', count(*) FILTER (WHERE origin = 'provider') FROM cs_all
UNION ALL SELECT 'matched_rows', count(*) FROM matched_cs
UNION ALL SELECT 'unmatched_rows', count(*) FROM ({UNMATCHED_CHANGES}) u
UNION ALL SELECT 'rejected_values', count(*) FROM ({REJECTED_VALUES}) rv
UNION ALL
{_op_counts()}
"""


def _sql_ts(value: str) -> str:
    return f"TIMESTAMP '{value}'"


def catch_up_sql(marks: tuple[str, ...]) -> str:
    """Replayed runs: run i refreshes the output of run i-1 with since = mark i-1, run_ts = mark i."""
    current = "organisation"
    for since, run_ts in zip(marks, marks[1:]):
        step = _refreshed().replace(SINCE, _sql_ts(since)).replace(RUN_TS, _sql_ts(run_ts))
        step = step.replace("FROM organisation o\n", f"FROM ({current}) o\n")
        current = f"SELECT * EXCLUDE (matched) FROM ({step}) r"
    return current


CATCH_UP_MARKS = tuple(f"{m} 00:00:00" for m in (
    "2024-07-01", "2024-08-01", "2024-09-01", "2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01"
))
REFRESH_CATCH_UP = catch_up_sql(CATCH_UP_MARKS)

PROVIDER_DESCRIPTION_CONFLICTS = f"""
SELECT provider_id, count(DISTINCT description) AS descriptions, max(description) AS chosen
FROM ({DATA_ROLE_PROVIDERS}) d
WHERE description IS NOT NULL
GROUP BY provider_id
HAVING count(DISTINCT description) >= 2
"""

_DIFF_COLUMNS = _AUDITED + (("created_by", "text"), ("created_on", "ts"), ("modified_by", "text"), ("modified_on", "ts"))

SNAPSHOT_DIFF = f"""
WITH a AS MATERIALIZED ({REFRESH_CATCH_UP}),
b AS MATERIALIZED (SELECT * FROM organisation)
""" + "\nUNION ALL\n".join(
    [
        f"""SELECT b.party_key, b.source_system, '{c}' AS column_name,
       {_audit_text('b.' + c, k)} AS old_value, {_audit_text('a.' + c, k)} AS new_value
FROM b JOIN a ON a.party_key = b.party_key AND a.source_system = b.source_system
WHERE b.{c} IS DISTINCT FROM a.{c}"""
        for c, k in _DIFF_COLUMNS
    ]
    + [
        """SELECT b.party_key, b.source_system, '<row>', 'present', 'absent' FROM b
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.party_key = b.party_key AND a.source_system = b.source_system)""",
        """SELECT a.party_key, a.source_system, '<row>', 'absent', 'present' FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.party_key = b.party_key AND a.source_system = b.source_system)""",
    ]
)

_VALUE = """nullif(trim(CASE attr_type WHEN 'CM-EPMTY' THEN coded_value WHEN 'CM-SIC' THEN fk_value ELSE free_value END), '')"""


def _value_on(attr_type: str) -> str:
    return (
        f"(SELECT arg_max(struct_pack(v := v.value), v.effective_date) FROM versions v WHERE v.attr_type = '{attr_type}' "
        "AND v.entity_id = d.entity_id AND v.effective_date <= d.effective_date).v"
    )


BUSINESS_HISTORY = f"""
WITH versions AS (
  SELECT entity_id, attr_type, effective_date,
         CASE WHEN count(*) FILTER (WHERE deleted OR (deleted = false AND {_VALUE} IS NULL)) = 0
              THEN max({_VALUE}) FILTER (WHERE deleted = false) END AS value
  FROM entity_attribute
  WHERE attr_type IN ('CM-VATRN', 'CM-NOEMP', 'CM-EPMTY', 'CM-SIC')
  GROUP BY ALL HAVING count(*) FILTER (WHERE deleted = false) > 0
),
dated AS (
  SELECT entity_id, effective_date, {_value_on('CM-VATRN')} AS vat_number, {_value_on('CM-NOEMP')} AS staff,
         {_value_on('CM-EPMTY')} AS kind, {_value_on('CM-SIC')} AS sic_code
  FROM (SELECT DISTINCT entity_id, effective_date FROM versions) d
),
typed AS (
  SELECT entity_id, effective_date, vat_number,
         CASE WHEN regexp_full_match(staff, '[+-]?[0-9]+') THEN TRY_CAST(staff AS INTEGER) END AS employees,
         (SELECT max(target_code) FROM code_xref x WHERE x.domain = 'OrganisationTypeCode'
            AND x.source_system_name = 'STAGING' AND x.source_code = kind) AS type_code, sic_code
  FROM dated
),
compared AS (
  SELECT *, lag(row(vat_number, employees, type_code, sic_code)) OVER w AS before, row_number() OVER w AS n
  FROM typed WINDOW w AS (PARTITION BY entity_id ORDER BY effective_date)
),
spans AS (
  SELECT *, lead(effective_date) OVER (PARTITION BY entity_id ORDER BY effective_date) AS valid_to
  FROM compared WHERE n = 1 OR row(vat_number, employees, type_code, sic_code) IS DISTINCT FROM before
)
SELECT k.party_key, s.entity_id, s.effective_date AS valid_from, s.valid_to, s.vat_number, s.employees, s.type_code, s.sic_code
FROM spans s JOIN ({BUSINESS_PARTY_KEYS}) k USING (entity_id)
"""
