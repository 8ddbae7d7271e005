"""DuckDB reference queries that compute the results of the claims jobs from the landing tables."""

from feedwright.plans.duckdb_terms import (
    ascii_upper,
    day,
    finite_sum,
    infer_layout_query,
    number,
    trim,
    whole,
)

FIELDS = "claim_id, patient_id, provider_npi, procedure_code, amount, service_date"


def judged(
    source: str, name: str = "judged", places: str = "[1, 2, 3, 4, 5, 6]"
) -> str:
    """Build CTEs that parse and validate each ``line`` of ``source``, using the field positions in ``places``."""
    return f"""
{name}_fields AS (
    SELECT *, len(string_split(line, '|')) AS width,
           list_transform(list_select(string_split(line, '|'), {places}), lambda raw: {trim("raw")}) AS f
    FROM {source}
),
{name}_failures AS (
    SELECT *, {whole("f[2]", "BIGINT")} AS patient, {number("f[5]")} AS money,
           CASE WHEN width < list_max({places}) THEN 'Expected ' || list_max({places}) || ' fields, got ' || width
                WHEN patient IS NULL THEN 'invalid literal for int() with base 10: ''' || f[2] || ''''
                WHEN money IS NULL THEN 'could not convert string to float: ''' || f[5] || ''''
           END AS failure
    FROM {name}_fields
),
{name} AS (
    SELECT * EXCLUDE (money, failure),
           IF(failure IS NULL, f[1], '_UNPARSEABLE') AS claim_id,
           IF(failure IS NULL, patient, -1) AS patient_id,
           IF(failure IS NULL, nullif(f[3], ''), NULL) AS provider_npi,
           IF(failure IS NULL, nullif(f[4], ''), NULL) AS procedure_code,
           IF(failure IS NULL, money, 0) AS amount,
           IF(failure IS NULL, nullif(f[6], ''), NULL) AS service_date,
           'PARSE_FAIL:' || failure[:200] AS parse_failure,
           coalesce(parse_failure, nullif(concat_ws(',',
               IF(amount < 0, 'NEGATIVE_AMOUNT', NULL),
               IF(NOT regexp_full_match(provider_npi, '[0-9]{{10}}'), 'INVALID_NPI', NULL),
               IF(NOT regexp_full_match(procedure_code, '[A-Z0-9]{{5}}'), 'INVALID_PROCEDURE_CODE', NULL)
           ), '')) AS _parse_errors,
           {day("service_date")} AS service_date_parsed,
           CASE WHEN amount < 100 THEN 'low' WHEN amount < 1000 THEN 'medium'
                WHEN amount < 10000 THEN 'high' ELSE 'very_high' END AS amount_tier
    FROM {name}_failures
)"""


def with_headers(source: str) -> str:
    """Build a subquery that adds ``cells``, ``is_header`` and the six field ``names`` to each line of ``source``."""
    return f"""(
    SELECT *, [{ascii_upper(trim("cell"))} FOR cell IN string_split(line, '|')] AS cells,
           list_sort([cell FOR cell IN cells IF list_contains(names, cell)]) = list_sort(names) AS is_header
    FROM {source}, (SELECT string_split(upper('{FIELDS}'), ', ') AS names)
)"""


def validated_by_header_ctes(source: str) -> str:
    """Like ``judged``, but take each line's field positions (``places``) from the preceding ``header`` in its file."""
    return f"""
bound AS (
    SELECT *, last_value(IF(is_header, line_no, NULL) IGNORE NULLS) OVER file AS header_line_no,
           last_value(IF(is_header, line_id, NULL) IGNORE NULLS) OVER file AS header_line_id,
           last_value(IF(is_header, cells, NULL) IGNORE NULLS) OVER file AS header
    FROM {with_headers(source)} WINDOW file AS (PARTITION BY file_name ORDER BY line_no, line_id) QUALIFY NOT is_header
),
placed AS (SELECT *, [list_position(coalesce(header, names), name) FOR name IN names] AS places FROM bound),
{judged("placed", places="places")}"""


def column_order_audit_ctes() -> str:
    """Build CTEs that audit each section's column order by enumerating every field-to-position matching.

    They must follow ``validated_by_header_ctes``. The result is in the ``orders`` CTE.
    """
    return f"""
sections AS (
    SELECT file_name, header_line_no, header_line_id, places AS declared, min(line_id) AS section,
           count(*) AS line_count, count(*) FILTER (width >= 6) AS witnesses,
           list(string_split(line, '|')) FILTER (width >= 6) AS statements, max(width) AS widest
    FROM judged GROUP BY ALL
),
heard AS (
    SELECT section, place, {trim("cells[place]")} AS v
    FROM sections, unnest(statements) AS s(cells), range(1, greatest(widest, list_max(declared)) + 1) AS p(place)
),
votes AS (
    SELECT section, place, field, CASE WHEN v IS NULL THEN false WHEN v <> '' OR field IN (2, 5) THEN [
        true, regexp_full_match(v, '[+-]?[0-9]+'), regexp_full_match(v, '[0-9]{{10}}'),
        regexp_full_match(v, '[A-Z0-9]{{5}}'), {number("v")} IS NOT NULL,
        regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND v >= '0001'
    ][field] END AS vote
    FROM heard, range(1, 7) AS f(field)
),
fits AS (SELECT section, place, field, 5 * count(*) FILTER (vote) >= 4 * count(vote) AS suits FROM votes GROUP BY ALL),
matchings AS (
    SELECT section, []::BIGINT[] AS chosen FROM sections WHERE witnesses >= 10
    UNION ALL
    SELECT section, list_append(chosen, place) FROM matchings JOIN fits USING (section)
    WHERE suits AND field = len(chosen) + 1 AND NOT list_contains(chosen, place)
),
complete AS (
    SELECT section, chosen, list_sort(chosen) = list_sort(declared)
           AND len([i FOR i IN range(1, 7) IF chosen[i] <> declared[i]]) = 2 AS is_swap
    FROM matchings JOIN sections USING (section) WHERE len(chosen) = 6
),
ways AS (
    SELECT section, count(*) AS ways, count(*) FILTER (is_swap) AS swaps, last(chosen ORDER BY is_swap) AS chosen
    FROM complete GROUP BY section
),
faults AS (
    SELECT section, string_agg(string_split('{FIELDS}', ', ')[field], ',' ORDER BY field) AS misfits
    FROM fits JOIN sections USING (section) WHERE place = declared[field] AND NOT suits GROUP BY section
),
orders AS (
    SELECT * EXCLUDE (statements),
           CASE WHEN witnesses < 10 THEN 'unchecked' WHEN misfits IS NULL THEN 'confirmed'
                WHEN ways = 1 THEN 'inferred' WHEN swaps = 1 THEN 'swapped' ELSE 'doubtful' END AS binding,
           IF(binding IN ('inferred', 'swapped'), chosen, declared) AS positions
    FROM sections LEFT JOIN ways USING (section) LEFT JOIN faults USING (section)
)"""


_HEADER = "(SELECT IF(starts_with(line, 'claim_id'), line, NULL) FROM claim_lines ORDER BY file_name, line_no LIMIT 1)"
_DATA_LINES = f"(SELECT * FROM claim_lines WHERE line IS DISTINCT FROM {_HEADER})"

WITH_CLAIMS = f"""
WITH data_lines AS {_DATA_LINES},
{judged("data_lines")},
valid AS (SELECT * FROM judged WHERE _parse_errors IS NULL),
newest AS (
    SELECT * FROM valid WHERE claim_id <> ''
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY arrived_at DESC, line_id DESC) = 1
),
current_providers AS (
    SELECT *, count(*) OVER (PARTITION BY npi) AS lookup_rows FROM providers
    QUALIFY row_number() OVER (
        PARTITION BY npi ORDER BY updated_at DESC NULLS LAST, name NULLS LAST, specialty NULLS LAST
    ) = 1
)"""

PARSED_LINES = f"{WITH_CLAIMS} SELECT line_id, {FIELDS}, parse_failure AS _parse_errors FROM judged"

VALIDATED_LINES = f"{WITH_CLAIMS} SELECT line_id, {FIELDS}, _parse_errors FROM judged"

DERIVED_COLUMNS = f"""{WITH_CLAIMS}
SELECT line_id, amount, service_date, service_date_parsed, amount_tier, 'claims_inbox' AS _source_file
FROM judged"""

NPI_CHECK_DIGITS = f"""{WITH_CLAIMS}
SELECT line_id, provider_npi,
       CASE WHEN regexp_full_match(provider_npi, '[0-9]{{10}}') THEN list_sum(list_transform(
                string_split(reverse('80840' || provider_npi), ''),
                lambda digit, place: IF(place % 2 = 1, digit::INT,
                                        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit::INT + 1])
            )) % 10 = 0
            WHEN provider_npi IS NOT NULL THEN false
       END AS check_ok
FROM judged WHERE parse_failure IS NULL"""

WITH_CURRENT_PROVIDER = f"""{WITH_CLAIMS}
SELECT line_id, claim_id, provider_npi, name AS provider_name, specialty AS provider_specialty,
       CASE WHEN provider_npi IS NULL THEN 'no_npi' WHEN npi IS NULL THEN 'unknown'
            WHEN lookup_rows > 1 THEN 'ambiguous' ELSE 'single' END AS match_status
FROM valid LEFT JOIN current_providers ON npi = provider_npi"""

LOOKUP_AUDIT = f"""{WITH_CLAIMS},
mentions AS (
    SELECT npi, count(entry) AS lookup_rows, count(*) - count(entry) AS claim_count,
           count(DISTINCT entry) AS entries
    FROM (SELECT npi, [name, specialty] AS entry FROM providers UNION ALL SELECT provider_npi, NULL FROM valid)
    WHERE npi IS NOT NULL GROUP BY npi
)
SELECT npi, CASE entries WHEN 0 THEN 'missing' WHEN 1 THEN 'duplicate' ELSE 'conflicting' END AS problem,
       lookup_rows, claim_count, claim_count * greatest(lookup_rows - 1, 0) AS extra_rows
FROM mentions WHERE lookup_rows <> 1"""

FILE_QUALITY = f"""{WITH_CLAIMS}
SELECT file_name, count(line_id) AS total_records,
       count(line_id) FILTER (_parse_errors IS NULL) AS valid_records,
       count(parse_failure) AS parse_failures,
       count(_parse_errors) - count(parse_failure) AS rule_failures,
       count(_parse_errors) / nullif(count(line_id), 0) AS error_rate
FROM (SELECT DISTINCT file_name FROM claim_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name"""

QUALITY_ALERTS = f"""{WITH_CLAIMS},
files AS (SELECT sender_id, file_name, count(*) AS n, count(_parse_errors) AS bad FROM judged GROUP BY ALL),
rated AS (
    SELECT *, (sum(bad) OVER others + 0.5)::DOUBLE / (sum(n) OVER others + 1) AS usual
    FROM files
    WINDOW others AS (
        PARTITION BY sender_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT sender_id, file_name, n AS total_records, bad / n AS error_rate, usual AS usual_rate,
       coalesce(bad > 2 * n * usual AND bad > n * usual + 4 * sqrt(n * usual * (1 - usual)), false) AS alert
FROM rated"""

CONTROL_TOTALS = f"""
WITH marked AS (
    SELECT file_name, try_cast(regexp_extract(line, '^TRAILER[|;]([0-9]{{1,18}})$', 1) AS BIGINT) AS stated,
           starts_with({ascii_upper("line")}, 'CLAIM_ID') AS is_heading
    FROM claim_lines
)
SELECT file_name, count(*) - count(stated) - count(*) FILTER (is_heading) AS claim_lines,
       sum(stated)::BIGINT AS stated_lines,
       coalesce(['short', 'agrees', 'long'][2 + sign(claim_lines - stated_lines)], 'no_trailer') AS status
FROM marked GROUP BY file_name"""

OBSERVED_LAYOUT = infer_layout_query(_DATA_LINES, _HEADER)

RECOVERED_SERVICE_DAYS = f"""{WITH_CLAIMS},
readings AS (
    SELECT *, regexp_full_match(service_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AS is_slashed,
           regexp_extract(service_date, '^([0-9]{{4}}(-[0-9][0-9]?){{2}})([ T][0-9]{{2}}(:[0-9]{{2}}){{2}})?$', 1)
               AS dashes,
           IF(dashes >= '0001', try_strptime(dashes, '%Y-%m-%d')::DATE, NULL) AS dashed,
           IF(regexp_full_match(service_date, '[0-9]{{8}}') AND service_date >= '0001',
              try_strptime(service_date, '%Y%m%d')::DATE, NULL) AS compact,
           IF(is_slashed AND right(service_date, 4) >= '0001', service_date, NULL) AS slashed,
           try_strptime(slashed, '%m/%d/%Y')::DATE AS mdy, try_strptime(slashed, '%d/%m/%Y')::DATE AS dmy
    FROM valid WHERE service_date IS NOT NULL AND service_date_parsed IS NULL
),
votes AS (
    SELECT *, count(mdy) FILTER (dmy IS NULL) OVER (PARTITION BY sender_id) AS for_months,
           count(dmy) FILTER (mdy IS NULL) OVER (PARTITION BY sender_id) AS for_days
    FROM readings
)
SELECT line_id, service_date,
       CASE WHEN dashed IS NOT NULL THEN 'dashed' WHEN compact IS NOT NULL THEN 'compact'
            WHEN mdy IS NULL AND dmy IS NULL THEN 'unknown'
            WHEN mdy IS NULL THEN 'day_first' WHEN dmy IS NULL THEN 'month_first'
            WHEN for_days > for_months THEN 'day_first' WHEN for_months > for_days OR mdy = dmy THEN 'month_first'
            ELSE 'ambiguous' END AS spelling,
       coalesce(dashed, compact, CASE spelling WHEN 'month_first' THEN mdy WHEN 'day_first' THEN dmy END)
           AS recovered_day
FROM votes"""

# Brute force: compare each mistyped NPI with every NPI in the provider table.
SUGGESTED_PROVIDER_IDS = f"""{WITH_CLAIMS},
billed AS (SELECT provider_npi, count(*) AS claim_count FROM valid GROUP BY ALL),
listed AS (
    SELECT npi, coalesce(claim_count, 0) AS uses
    FROM current_providers LEFT JOIN billed ON npi = provider_npi WHERE regexp_full_match(npi, '[0-9]{{10}}')
),
mistyped AS (
    SELECT * FROM billed ANTI JOIN listed ON npi = provider_npi
    WHERE provider_npi IN (SELECT provider_npi FROM ({NPI_CHECK_DIGITS}) WHERE NOT check_ok)
)
SELECT provider_npi, claim_count, count(npi) AS candidates, first(npi ORDER BY uses DESC, npi) AS suggested_npi
FROM mistyped LEFT JOIN listed ON damerau_levenshtein(npi, provider_npi) = 1
GROUP BY provider_npi, claim_count"""

ERROR_BREAKDOWN = f"""{WITH_CLAIMS},
reasons AS (
    SELECT sender_id, file_name, line_id, unnest(
        CASE WHEN width < 6 THEN ['FIELD_COUNT'] WHEN patient IS NULL THEN ['BAD_PATIENT_ID']
             WHEN parse_failure IS NOT NULL THEN ['BAD_AMOUNT'] ELSE string_split(_parse_errors, ',') END
    ) AS reason
    FROM judged
)
SELECT sender_id, reason, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(line_id) AS example_line_id, count(*) / min(sent) AS share
FROM reasons JOIN (SELECT sender_id, count(*) AS sent FROM judged GROUP BY ALL) USING (sender_id)
GROUP BY sender_id, reason"""

FAILURE_PATTERNS = f"""{WITH_CLAIMS}
SELECT regexp_replace(regexp_replace(line, '[0-9]+', '9', 'g'), '[a-zA-Z]+', 'a', 'g')[:60] AS shape,
       count(*) AS line_count, count(DISTINCT sender_id) AS sender_count, min(line_id) AS example_line_id
FROM judged WHERE parse_failure IS NOT NULL GROUP BY shape"""

COLUMN_PROFILE = f"""{WITH_CLAIMS},
names AS (SELECT unnest(string_split('{FIELDS}', ', ')) AS field, unnest(range(1, 7)) AS place),
cells AS (SELECT unnest(range(1, 7)) AS place, unnest(f[:6]) AS value FROM judged WHERE width >= 6),
tops AS (
    SELECT place, value AS top_value, count(*) AS top_count FROM cells WHERE value <> '' GROUP BY place, value
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, value) = 1
)
SELECT field, count(*) FILTER (value = '') AS blank_count, count(nullif(value, '')) AS filled_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       min(length(nullif(value, '')))::INT AS min_chars, max(length(nullif(value, '')))::INT AS max_chars,
       min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count
FROM names LEFT JOIN cells USING (place) LEFT JOIN tops USING (place) GROUP BY field"""

HEADER_LAYOUTS = f"""WITH {validated_by_header_ctes("claim_lines")}
SELECT sender_id, array_to_string(places, ',') AS positions,
       IF(header IS NULL, NULL, coalesce(array_to_string([c FOR c IN header IF NOT list_contains(names, c)], '|'), ''))
           AS ignored_fields,
       count(DISTINCT file_name) AS file_count, count(*) AS line_count, count(_parse_errors) AS error_count
FROM judged GROUP BY ALL"""

COLUMN_ORDERS = f"""WITH RECURSIVE {validated_by_header_ctes("claim_lines")}, {column_order_audit_ctes()}
SELECT file_name, header_line_no, line_count, witnesses, array_to_string(declared, ',') AS declared,
       coalesce(misfits, '') AS misfits, array_to_string(positions, ',') AS positions, binding
FROM orders"""

RESENT_FILES = """
WITH files AS (
    SELECT file_name, list(line ORDER BY line_no) AS content, min(arrived_at) AS arrived_at
    FROM claim_lines GROUP BY file_name
)
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file,
       len(content) AS line_count
FROM files QUALIFY original_file <> file_name"""

RESUBMISSIONS = f"""{WITH_CLAIMS}
SELECT claim_id, count(*) AS deliveries,
       count(DISTINCT (patient_id, provider_npi, procedure_code, amount, service_date)) AS versions,
       first(line_id ORDER BY arrived_at, line_id) AS first_line_id,
       last(line_id ORDER BY arrived_at, line_id) AS last_line_id,
       first(amount ORDER BY arrived_at, line_id) AS first_amount,
       last(amount ORDER BY arrived_at, line_id) AS last_amount
FROM valid WHERE claim_id <> '' GROUP BY claim_id HAVING count(*) > 1"""

TIER_BY_SPECIALTY = f"""{WITH_CLAIMS}
SELECT amount_tier, specialty AS provider_specialty, count(*) AS claim_count,
       {finite_sum("amount")} AS total_amount
FROM valid LEFT JOIN current_providers ON npi = provider_npi GROUP BY amount_tier, specialty"""

TOP_PROVIDERS = f"""{WITH_CLAIMS}
SELECT specialty AS provider_specialty,
       (row_number() OVER (PARTITION BY specialty ORDER BY count(*) DESC, provider_npi))::INT AS position,
       provider_npi, name AS provider_name, count(*) AS claim_count,
       count(DISTINCT patient_id) AS patient_count, {finite_sum("amount")} AS total_amount
FROM valid JOIN current_providers ON npi = provider_npi
GROUP BY specialty, provider_npi, name QUALIFY position <= 10"""

ARRIVAL_LAG = f"""{WITH_CLAIMS}
SELECT sender_id,
       CASE WHEN lag > 30 THEN 'older' WHEN lag > 7 THEN 'month' WHEN lag >= 0 THEN 'week'
            WHEN lag < 0 THEN 'future' ELSE 'no_date' END AS bucket,
       count(*) AS claim_count, count(DISTINCT service_date_parsed) AS service_days, max(lag)::INT AS max_lag
FROM (SELECT *, arrived_at::DATE - service_date_parsed AS lag FROM valid) GROUP BY sender_id, bucket"""

WEEK_FROM_PARTITIONS = f"""{WITH_CLAIMS}
SELECT service_date_parsed, amount_tier, count(*) AS claim_count, {finite_sum("amount")} AS total_amount
FROM valid WHERE service_date_parsed BETWEEN '2024-01-15' AND '2024-01-21'
GROUP BY service_date_parsed, amount_tier"""

WITH_RETRIED = f"""{WITH_CLAIMS},
held AS (
    SELECT line_id, IF(contains(line, '|'), line, replace(line, ';', '|')) AS piped,
           list_transform(string_split(piped, '|'), lambda raw: {trim("raw")}) AS p
    FROM judged WHERE _parse_errors IS NOT NULL
),
repaired AS (
    SELECT line_id, IF(len(p) < 6, piped, concat_ws('|', p[1], p[2], regexp_replace(p[3], '[- ]', '', 'g'),
        {ascii_upper("p[4]")},
        regexp_replace(p[5], '^[$]', ''), p[6])) AS line
    FROM held
),
{judged("repaired", "retried")}"""

REPLAYED_QUARANTINE = f"""{WITH_RETRIED}
SELECT line_id, _parse_errors IS NULL AS recovered, {FIELDS}, _parse_errors FROM retried"""

RECONCILED_LEDGER = f"""{WITH_CLAIMS},
compared AS (
    SELECT n.claim_id, l.claim_id IS NULL AS is_new, n.amount AS feed_amount, l.amount AS ledger_amount,
           concat_ws(',',
               IF(n.patient_id IS DISTINCT FROM l.patient_id, 'patient_id', NULL),
               IF(n.provider_npi IS DISTINCT FROM l.provider_npi, 'provider_npi', NULL),
               IF(n.procedure_code IS DISTINCT FROM l.procedure_code, 'procedure_code', NULL),
               IF(n.amount IS DISTINCT FROM l.amount, 'amount', NULL),
               IF(n.service_date_parsed IS DISTINCT FROM l.service_date, 'service_date', NULL)
           ) AS changes
    FROM newest n LEFT JOIN claim_ledger l ON n.claim_id = l.claim_id
)
SELECT claim_id, IF(is_new, 'new', IF(changes = '', 'same', 'changed')) AS status,
       IF(status = 'changed', changes, NULL) AS changed_fields, feed_amount, ledger_amount
FROM compared"""

MERGED_LEDGER = f"""{WITH_CLAIMS}
SELECT claim_id, patient_id, provider_npi, procedure_code, amount, service_date_parsed AS service_date,
       arrived_at AS loaded_at,
       IF(claim_id IN (SELECT claim_id FROM claim_ledger), 'updated', 'inserted') AS change
FROM newest
UNION ALL
SELECT {FIELDS}, loaded_at, 'kept' FROM claim_ledger ANTI JOIN newest USING (claim_id)"""

LEDGER_WITHOUT_RESENT = f"""{WITH_CLAIMS},
remaining AS (
    SELECT * FROM valid WHERE claim_id <> '' AND file_name NOT IN (SELECT file_name FROM ({RESENT_FILES}))
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY arrived_at DESC, line_id DESC) = 1
)
SELECT claim_id, patient_id, provider_npi, procedure_code, amount, service_date_parsed AS service_date,
       arrived_at AS loaded_at,
       IF(claim_id IN (SELECT claim_id FROM claim_ledger), 'updated', 'inserted') AS change
FROM remaining
UNION ALL
SELECT {FIELDS}, loaded_at, 'kept' FROM claim_ledger ANTI JOIN remaining USING (claim_id)"""

PATIENT_HISTORY = f"""{WITH_CLAIMS}
SELECT patient_id, count(*) FILTER (is_feed) AS feed_claims, count(*) FILTER (NOT is_feed) AS ledger_claims,
       {finite_sum("IF(is_feed, amount, NULL)")} AS feed_amount,
       {finite_sum("IF(is_feed, NULL, amount)")} AS ledger_amount,
       min(served) AS first_service, max(served) AS last_service
FROM (
    SELECT patient_id, true AS is_feed, amount, service_date_parsed AS served FROM valid
    UNION ALL SELECT patient_id, false, amount, service_date FROM claim_ledger
) GROUP BY patient_id"""

MIGRATED_LEDGER = """
WITH checked AS (
    SELECT *, try_cast(printf('%.2f', amount) AS DECIMAL(7, 2)) AS exact_amount,
           concat_ws(',',
               IF(amount IS DISTINCT FROM exact_amount::VARCHAR::DOUBLE, 'amount', NULL),
               IF(service_date IS NULL, 'service_date', NULL)
           ) AS faults
    FROM claim_ledger
)
SELECT claim_id, 'migrated' AS target, patient_id::VARCHAR AS patient_id, provider_npi AS npi, procedure_code,
       exact_amount AS amount, service_date, NULL::VARCHAR AS currency
FROM checked WHERE faults = ''
UNION ALL BY NAME
SELECT claim_id, 'held' AS target, faults AS failed_fields, amount AS held_amount FROM checked WHERE faults <> ''"""

PROVIDER_VERSIONS = f"""
WITH states AS (
    SELECT * FROM providers WHERE npi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY npi, updated_at ORDER BY name NULLS LAST, specialty NULLS LAST) = 1
),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY npi ORDER BY updated_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
         OR specialty IS DISTINCT FROM lag(specialty) OVER w
),
history AS (
    SELECT npi, (row_number() OVER w)::INT AS version, name, specialty, updated_at AS valid_from,
           lead(updated_at) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY npi ORDER BY updated_at NULLS FIRST)
)
SELECT history.*, count(claim_id) AS claim_count, {finite_sum("amount")} AS total_amount
FROM history LEFT JOIN claim_ledger ON npi = provider_npi
    AND service_date::TIMESTAMP >= coalesce(valid_from, '-infinity')
    AND service_date::TIMESTAMP < coalesce(valid_to, 'infinity')
GROUP BY ALL"""
