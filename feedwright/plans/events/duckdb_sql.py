"""DuckDB reference queries that compute the expected event job results from the landing tables."""

from feedwright.plans.duckdb_terms import (
    bigint,
    day,
    try_parse_json,
    kind,
    merged_type_expr,
)

WITH_EVENTS = f"""
WITH RECURSIVE docs AS (
    SELECT *, received_at::DATE AS batch_day, {try_parse_json("doc")} AS j FROM event_docs
),
events AS (
    SELECT *, {bigint("(j -> '$.id')")} AS id, j ->> '$.event' AS event,
           j ->> '$.user.name' AS user_name, j ->> '$.user.tier' AS user_tier,
           IF(json_type(j, '$.tags') = 'ARRAY', j ->> '$.tags[*]', NULL) AS tags
    FROM docs
),
members AS (
    SELECT doc_id, received_at, batch_day, m.key AS field, m.value, {kind("m.value")} AS kind
    FROM docs, json_each(j) AS m
),
baseline(field, baseline_type) AS (
    VALUES ('id', 'bigint'), ('event', 'string'), ('user', 'struct'), ('tags', 'array')
)"""

# Every JSON node of every document, with its exact path and a normalized path without array indices.
WITH_NODES = f"""{WITH_EVENTS},
nodes(doc_id, batch_day, exact_path, path, ancestors, value) AS (
    SELECT doc_id, batch_day, '$.' || field, field, []::VARCHAR[], value FROM members
    UNION ALL
    SELECT doc_id, batch_day,
           exact_path || IF(json_type(n.value) = 'ARRAY', '[' || c.key || ']', '.' || c.key),
           n.path || IF(json_type(n.value) = 'ARRAY', '[]', '.' || c.key),
           list_append(ancestors, n.path), c.value
    FROM (SELECT * FROM nodes WHERE json_type(value) IN ('ARRAY', 'OBJECT')) AS n, json_each(n.value) AS c
),
kinds AS (
    SELECT DISTINCT batch_day, path, ancestors, {kind("value")} AS kind FROM nodes
    UNION
    SELECT batch_day, path || '[]', list_append(ancestors, path), NULL FROM nodes WHERE json_type(value) = 'ARRAY'
)"""


def inferred_paths_ctes(batch_expr: str) -> str:
    """Build CTEs that infer JSON paths and types per value of ``batch_expr``. The final CTE is ``listed``."""
    return f"""
merged_paths AS (
    SELECT {batch_expr} AS batch, path, min(ancestors) AS ancestors, {merged_type_expr("kind", "string", "string")} AS data_type
    FROM kinds GROUP BY batch, path
),
listed AS (
    SELECT batch, path, data_type FROM merged_paths AS p
    WHERE NOT EXISTS (
        SELECT 1 FROM merged_paths AS a
        WHERE a.batch = p.batch AND a.data_type = 'string' AND list_contains(p.ancestors, a.path)
    )
)"""


_WITH_DRIFT = f"""{WITH_EVENTS},
observed AS (
    SELECT batch_day, field, {merged_type_expr("kind", "mixed", "void")} AS observed_type FROM members GROUP BY batch_day, field
),
expected AS (SELECT * FROM (SELECT DISTINCT batch_day FROM docs WHERE j IS NOT NULL), baseline),
drift AS (
    SELECT batch_day, field,
           CASE WHEN baseline_type IS NULL THEN 'new' WHEN observed_type IS NULL THEN 'missing'
                WHEN observed_type <> baseline_type AND observed_type <> 'void' THEN 'retyped'
                ELSE 'same' END AS status,
           baseline_type, observed_type,
           NOT bool_or(status IN ('missing', 'retyped')) OVER (PARTITION BY batch_day) AS compatible
    FROM observed FULL JOIN expected USING (batch_day, field)
)"""

TYPED_EVENTS = (
    f"{WITH_EVENTS} SELECT doc_id, id, event, user_name, user_tier, tags FROM events"
)

# Omits the error message column.
AUDITED_EVENTS = f"""{WITH_EVENTS},
audited AS (
    SELECT *, coalesce(j IS NULL OR {kind("(j -> '$.id')")} <> 'bigint' OR {kind("(j -> '$.user')")} <> 'struct'
                       OR json_type(j, '$.tags') <> 'ARRAY', false) AS is_error
    FROM events
)
SELECT doc_id, id, event, user_name, user_tier, coalesce(len(tags), 0) AS tag_count, is_error
FROM audited WHERE NOT is_error
UNION ALL SELECT doc_id, NULL, '_PARSE_ERROR', NULL, NULL, 0, true FROM audited WHERE is_error"""

ENVELOPE_PATHS = f"""{WITH_EVENTS}
SELECT doc_id, j ->> '$.id' AS id, j ->> '$.metadata.timestamp' AS timestamp,
       j ->> '$.metadata.source' AS source, j ->> '$.payload.action' AS action
FROM docs"""

TAG_ROWS = f"{WITH_EVENTS} SELECT doc_id, id, unnest(tags) AS tag FROM events"

LEAF_VALUES = f"""{WITH_NODES}
SELECT doc_id, exact_path AS path, coalesce({kind("value")}, 'null') AS kind,
       IF(kind IN ('string', 'bigint', 'boolean'), value ->> '$', NULL) AS text_value,
       IF(kind = 'double', try_cast(value ->> '$' AS DOUBLE), NULL) AS double_value
FROM nodes WHERE kind NOT IN ('array', 'struct') OR value::VARCHAR IN ('[]', '{{}}')"""

SCHEMA_DRIFT = f"{_WITH_DRIFT} SELECT * FROM drift"

NESTED_DRIFT = f"""{WITH_NODES}, {inferred_paths_ctes("batch_day")},
days AS (
    SELECT batch_day, lag(batch_day) OVER (ORDER BY batch_day) AS previous_day
    FROM (SELECT DISTINCT batch_day FROM docs WHERE j IS NOT NULL) QUALIFY previous_day IS NOT NULL
),
today AS (SELECT days.*, path, data_type AS current_type FROM days JOIN listed ON batch = batch_day),
earlier AS (SELECT days.*, path, data_type AS previous_type FROM days JOIN listed ON batch = previous_day)
SELECT batch_day, path, previous_day,
       CASE WHEN previous_type IS NULL THEN 'new' WHEN current_type IS NULL THEN 'missing' ELSE 'retyped' END AS status,
       previous_type, current_type, bool_and(status = 'new') OVER (PARTITION BY batch_day) AS compatible
FROM today FULL JOIN earlier USING (batch_day, previous_day, path)
WHERE previous_type IS DISTINCT FROM current_type"""

EVOLVING_LOAD = f"""{_WITH_DRIFT},
debuts AS (SELECT field, min(batch_day) AS batch_day FROM drift WHERE compatible AND status = 'new' GROUP BY field)
SELECT batch_day, compatible AS accepted, IF(compatible, n, 0) AS rows_loaded, IF(compatible, 0, n) AS rows_held,
       coalesce(names, '') AS added_columns
FROM (SELECT DISTINCT batch_day, compatible FROM drift)
JOIN (SELECT batch_day, count(j) AS n FROM docs GROUP BY batch_day) USING (batch_day)
LEFT JOIN (SELECT batch_day, string_agg(field, ',' ORDER BY field) AS names FROM debuts GROUP BY batch_day)
USING (batch_day)"""

FIRST_PER_ID = f"""{WITH_EVENTS}
SELECT id, doc_id, received_at, event, user_name, user_tier,
       count(*) OVER (PARTITION BY id) AS copies, count(DISTINCT doc) OVER (PARTITION BY id) AS variants
FROM events WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, doc_id) = 1"""

DAILY_ACTIVITY = f"""{WITH_EVENTS}
SELECT event_day, source, count(*) AS event_count, count(DISTINCT user_name) AS user_count,
       count(*) FILTER (batch_day > event_day) AS late_count
FROM (
    SELECT *, (j ->> '$.metadata.timestamp')[:10] AS stamp, {day("stamp")} AS event_day,
           j ->> '$.metadata.source' AS source
    FROM events WHERE j IS NOT NULL
) GROUP BY event_day, source"""

TAGS_BY_TIER = f"""{WITH_EVENTS}
SELECT user_tier,
       (row_number() OVER (PARTITION BY user_tier ORDER BY count(DISTINCT doc_id) DESC, tag))::INT AS position,
       tag, count(DISTINCT doc_id) AS doc_count, count(DISTINCT user_name) AS user_count
FROM (SELECT *, unnest(tags) AS tag FROM events) WHERE tag IS NOT NULL
GROUP BY user_tier, tag QUALIFY position <= 10"""

RELATED_TABLES = f"""{WITH_EVENTS},
goods AS (
    SELECT doc_id, g.key::INT AS position, g.value
    FROM docs, json_each(IF(json_type(j, '$.payload.goods') = 'ARRAY', j -> '$.payload.goods', NULL)) AS g
)
SELECT 'events' AS target, doc_id, NULL::INT AS position, id, event, user_name, user_tier
FROM events WHERE j IS NOT NULL
UNION ALL BY NAME
SELECT 'tags' AS target, doc_id, (generate_subscripts(tags, 1) - 1)::INT AS position, unnest(tags) AS tag FROM events
UNION ALL BY NAME
SELECT 'goods' AS target, doc_id, position, value ->> '$.sku' AS sku, {bigint("(value -> '$.qty')")} AS qty FROM goods
UNION ALL BY NAME
SELECT 'errors' AS target, doc_id, doc FROM docs WHERE j IS NULL"""

_WITH_REBUILT = f"""
WITH flat AS ({RELATED_TABLES}),
elements AS (
    SELECT doc_id, list(tag ORDER BY position) FILTER (target = 'tags') AS tags,
           list({{'sku': sku, 'qty': qty}} ORDER BY position) FILTER (target = 'goods') AS goods
    FROM flat GROUP BY doc_id
),
rebuilt AS (
    SELECT doc_id, id, to_json({{
        'id': id, 'event': event, 'user': {{'name': user_name, 'tier': user_tier}},
        'tags': coalesce(tags, []), 'payload': {{'goods': coalesce(goods, [])}}
    }})::VARCHAR AS document
    FROM flat JOIN elements USING (doc_id) WHERE target = 'events'
)"""

REBUILT_EVENTS = f"{_WITH_REBUILT} SELECT doc_id, document FROM rebuilt"

TABLES_WITHOUT_RESENT = f"""{_WITH_REBUILT}
SELECT * FROM flat WHERE doc_id NOT IN (
    SELECT doc_id FROM rebuilt WHERE id IS NOT NULL QUALIFY doc_id > min(doc_id) OVER (PARTITION BY document)
)"""

TABLES_BY_TYPE = f"""{WITH_NODES},
typed_nodes AS (
    SELECT event, path, ancestors, {kind("value")} AS kind FROM nodes JOIN events USING (doc_id)
    UNION ALL
    SELECT event, path || '[]', list_append(ancestors, path), NULL
    FROM nodes JOIN events USING (doc_id) WHERE json_type(value) = 'ARRAY'
),
paths AS (
    SELECT event, path, min(ancestors) AS ancestors, {merged_type_expr("kind", "string", "string")} AS data_type,
           count(kind) AS value_count
    FROM typed_nodes GROUP BY event, path
),
sizes AS (SELECT event AS event_type, count(*) AS row_count FROM events WHERE j IS NOT NULL GROUP BY event)
SELECT event_type, path, data_type, row_count, value_count
FROM paths AS p JOIN sizes ON event IS NOT DISTINCT FROM event_type
WHERE NOT EXISTS (
    SELECT 1 FROM paths AS a
    WHERE a.event IS NOT DISTINCT FROM p.event AND a.data_type = 'string' AND list_contains(p.ancestors, a.path)
)"""
