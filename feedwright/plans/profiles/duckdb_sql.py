"""DuckDB reference queries for the profile jobs, run against the landing tables."""

FLAT_PROFILES = """
SELECT profile_id, user_id, address.street, address.city, address.zip,
       address IS NOT NULL AS has_address, coalesce(len(tags), 0)::INT AS tag_count
FROM user_profiles"""

SCORE_STATS = """
WITH latest AS (
    SELECT scores FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, profile_id DESC) = 1
),
entries AS (SELECT unnest(map_keys(scores)) AS score_name, unnest(map_values(scores)) AS score FROM latest)
SELECT score_name, count(*) AS user_count, count(*) FILTER (isfinite(score)) AS finite_count,
       min(score) FILTER (isfinite(score)) AS min_score, avg(score) FILTER (isfinite(score)) AS mean_score,
       max(score) FILTER (isfinite(score)) AS max_score
FROM entries GROUP BY score_name"""
