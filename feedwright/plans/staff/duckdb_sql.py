"""DuckDB reference queries for the staff jobs, run against the landing tables."""

from feedwright.plans.duckdb_terms import (
    day,
    infer_layout_query,
    try_parse_json,
    kind,
    number,
    trim,
    whole,
)

_WITH_PAYROLL = f"""
WITH typed AS (
    SELECT *, string_split(line, ',') AS raw, list_transform(raw, lambda field: {trim("field")}) AS f,
           {whole("f[2]", "INT")} AS years, {number("f[3]")} AS money
    FROM payroll_lines
),
payroll AS (
    SELECT *, (CASE
        WHEN len(raw) < 3 THEN 'Expected 3 fields, got ' || len(raw)
        WHEN f[2] <> '' AND years IS NULL THEN 'invalid literal for int() with base 10: ''' || raw[2] || ''''
        WHEN f[3] <> '' AND money IS NULL THEN 'could not convert string to float: ''' || raw[3] || ''''
    END)[:200] AS _parse_error
    FROM typed
)"""

AUDITED_PAYROLL = f"""{_WITH_PAYROLL}
SELECT line_id, IF(_parse_error IS NULL, nullif(f[1], ''), NULL) AS name,
       IF(_parse_error IS NULL, years, NULL) AS age, IF(_parse_error IS NULL, money, NULL) AS salary, _parse_error
FROM payroll"""

PAYROLL_LAYOUT = infer_layout_query("payroll_lines")

PAYROLL_FILE_GATE = f"""{_WITH_PAYROLL}
SELECT file_name, count(*) AS line_count, count(_parse_error) AS bad_lines,
       min(line_id) FILTER (_parse_error IS NOT NULL) AS first_bad_line_id,
       first(_parse_error ORDER BY line_id) FILTER (_parse_error IS NOT NULL) AS first_error,
       bad_lines = 0 AS accepted, IF(accepted, line_count, 0) AS rows_loaded
FROM payroll GROUP BY file_name"""

_QUOTED_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_UNQUOTED = """IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)"""

# Omits the error message text.
QUOTED_PAYROLL = f"""
WITH fields AS (
    SELECT line_id, regexp_full_match(line || ',', '(?:(?:{_QUOTED_FIELD}),){{3,}}') AS well_formed,
           list_transform(regexp_extract_all(line || ',', '({_QUOTED_FIELD}),', 1),
                          lambda field: nullif({trim(_UNQUOTED)}, '')) AS f
    FROM payroll_lines
),
judged AS (
    SELECT *, {whole("f[2]", "INT")} AS years, {number("f[3]")} AS money,
           NOT well_formed OR (f[2] IS NOT NULL AND years IS NULL) OR (f[3] IS NOT NULL AND money IS NULL) AS is_error
    FROM fields
)
SELECT line_id, IF(is_error, NULL, f[1]) AS name, IF(is_error, NULL, years) AS age,
       IF(is_error, NULL, money) AS salary, is_error
FROM judged"""

_WITH_VIOLATIONS = f"""
WITH arrays AS (SELECT record_id, batch_id, {try_parse_json("record", "ARRAY")} AS j FROM employee_tuples),
wanted(field, place, wanted_kind) AS (
    VALUES ('name', 0, 'string'), ('age', 1, 'bigint'), ('salary', 2, 'double'),
           ('active', 3, 'boolean'), ('created_at', 4, 'string')
),
cells AS (
    SELECT *, {kind("(j -> place)")} AS found_kind, j ->> place AS text
    FROM arrays, wanted WHERE json_array_length(j) = 5
),
violations AS (
    SELECT record_id, 'record' AS field, batch_id, IF(j IS NULL, 'unreadable', 'arity') AS problem
    FROM arrays WHERE json_array_length(j) IS DISTINCT FROM 5
    UNION ALL
    SELECT record_id, field, batch_id, CASE
        WHEN found_kind IS NULL THEN IF(field = 'name', 'required', NULL)
        WHEN found_kind <> wanted_kind THEN 'type'
        WHEN field = 'age' AND try_cast(text AS INT) IS NULL THEN 'range'
        WHEN field = 'created_at' AND ({day("text[:10]")} IS NULL
             OR NOT regexp_full_match(text[11:], ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) THEN 'format'
    END AS problem
    FROM cells WHERE problem IS NOT NULL
)"""

RECORD_VIOLATIONS = f"{_WITH_VIOLATIONS} SELECT * FROM violations"

ACCEPTED_RECORDS = f"""{_WITH_VIOLATIONS}
SELECT record_id, batch_id, j ->> 0 AS name, try_cast(j ->> 1 AS INT) AS age, try_cast(j ->> 2 AS DOUBLE) AS salary,
       try_cast(j ->> 3 AS BOOLEAN) AS active, try_cast(j ->> 4 AS TIMESTAMP) AS created_at
FROM arrays ANTI JOIN violations USING (batch_id)"""

PARSER_CUTOVER = f"""
WITH compared AS (
    SELECT line_id, file_name, o.is_error AS old_fails, n._parse_error IS NOT NULL AS new_fails,
           nullif(concat_ws(',',
               IF(o.name IS DISTINCT FROM n.name, 'name', NULL),
               IF(o.age IS DISTINCT FROM n.age, 'age', NULL),
               IF(o.salary IS DISTINCT FROM n.salary, 'salary', NULL)
           ), '') AS differing,
           o.name AS old_name, o.age AS old_age, o.salary AS old_salary,
           n.name AS new_name, n.age AS new_age, n.salary AS new_salary
    FROM payroll_lines JOIN ({QUOTED_PAYROLL}) AS o USING (line_id) JOIN ({AUDITED_PAYROLL}) AS n USING (line_id)
)
SELECT line_id, file_name, IF(old_fails, 'newly_accepted', IF(new_fails, 'newly_rejected', 'changed')) AS change,
       IF(change = 'changed', differing, NULL) AS changed_fields,
       old_name, old_age, old_salary, new_name, new_age, new_salary
FROM compared WHERE old_fails <> new_fails OR differing IS NOT NULL"""

# Omits the column that records which parser handled each line.
HANDED_OVER_PAYROLL = QUOTED_PAYROLL
