"""DuckDB reference queries for the message jobs, run against the landing tables.

DuckDB cannot decode non-UTF-8 keys, so these queries assume all keys are valid UTF-8.
"""

from feedwright.plans.duckdb_terms import bigint, try_parse_json, number, trim

WITH_MESSAGES = f"""
WITH RECURSIVE deliveries AS (
    SELECT partition_no, msg_offset, sent_at, msg_value, decode(msg_key) AS message_key, j IS NOT NULL AS readable,
           {bigint("(j -> '$.user_id')")} AS user_id, j ->> '$.action' AS action, j ->> '$.amount' AS amount
    FROM (SELECT *, {try_parse_json("body")} AS j FROM (SELECT *, try(decode(msg_value)) AS body FROM topic_messages))
),
messages AS (SELECT DISTINCT *, {number(trim("amount"))} AS money FROM deliveries)"""

DECODED_MESSAGES = f"""{WITH_MESSAGES}
SELECT partition_no, msg_offset, message_key, user_id, action, amount FROM deliveries"""

OFFSET_AUDIT = f"""{WITH_MESSAGES}
SELECT partition_no, count(*) AS message_count, min(delivered) - count(*) AS redeliveries,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
       count(*) FILTER (msg_value IS NULL) AS deletions,
       count(*) FILTER (msg_value IS NOT NULL AND NOT readable) AS undecodable
FROM (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) - 1, 0) AS gap
    FROM messages
)
JOIN (SELECT partition_no, count(*) AS delivered FROM deliveries GROUP BY partition_no) USING (partition_no)
GROUP BY partition_no"""

SPEND_BY_CITY = f"""{WITH_MESSAGES}
SELECT city, count(*) AS payment_count, count(DISTINCT user_id) AS payer_count, sum(money) AS total_amount
FROM messages LEFT JOIN (
    SELECT user_id, address.city FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, profile_id DESC) = 1
) USING (user_id)
WHERE action = 'pay' AND isfinite(money) GROUP BY city"""

IDENTITY_GROUPS = f"""{WITH_MESSAGES},
uses AS (SELECT DISTINCT user_id, nullif(message_key, '') AS device FROM deliveries WHERE user_id IS NOT NULL),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY device) AS hub FROM uses WHERE device IS NOT NULL),
links AS (SELECT user_id AS a, hub AS b FROM spokes UNION SELECT hub, user_id FROM spokes),
reached(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM uses WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE b > origin
),
grouped AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
SELECT user_id, group_id, user_count, key_count FROM grouped JOIN (
    SELECT group_id, count(DISTINCT user_id) AS user_count, count(DISTINCT device) AS key_count
    FROM grouped JOIN uses USING (user_id) GROUP BY group_id
) USING (group_id)"""
