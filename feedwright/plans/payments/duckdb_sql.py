"""DuckDB reference queries for the payment jobs, run against the landing tables."""

from feedwright.plans.duckdb_terms import ascii_upper, finite_sum, number, trim


def _normalized_key_lookup(key: str) -> str:
    matching_keys = f"list_filter(map_keys(fields), lambda k: {ascii_upper(trim('k'))} = '{key.upper()}')"
    return f"fields[IF(list_contains({matching_keys}, '{key}'), '{key}', list_min({matching_keys}))]"


EXPECTED_FIELDS = """
SELECT record_id, fields['transaction_id'] AS transaction_id, fields['amount'] AS amount,
       fields['currency'] AS currency
FROM payment_dicts"""

TYPED_PAYMENTS = f"""
WITH projected AS (
    SELECT record_id, {_normalized_key_lookup("transaction_id")} AS transaction_id,
           nullif({trim(_normalized_key_lookup("amount"))}, '') AS amount_text, {_normalized_key_lookup("currency")} AS currency
    FROM payment_dicts
)
SELECT record_id, transaction_id, {number("amount_text")} AS amount, currency,
       nullif(concat_ws(',',
           IF(transaction_id IS NULL, 'transaction_id:required', NULL),
           CASE WHEN amount_text IS NULL THEN 'amount:required' WHEN amount IS NULL THEN 'amount:unfit' END
       ), '') AS _errors
FROM projected"""

KEY_CENSUS = """
WITH entries AS (
    SELECT unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value, received_at FROM payment_dicts
),
wanted(field, is_wanted) AS (VALUES ('transaction_id', true), ('amount', true), ('currency', true))
SELECT field, coalesce(bool_or(is_wanted), false) AS expected, count(received_at) AS present_count,
       count(received_at) - count(value) AS null_count,
       (SELECT count(*) FROM payment_dicts) - count(received_at) AS absent_count, min(received_at) AS first_seen
FROM entries FULL JOIN wanted USING (field) GROUP BY field"""

CURRENCY_TOTALS = f"""
WITH kept AS (
    SELECT {number(trim("fields['amount']"))} AS amount,
           nullif({ascii_upper(trim("fields['currency']"))}, '') AS currency
    FROM payment_dicts
    QUALIFY fields['transaction_id'] IS NULL
         OR row_number() OVER (PARTITION BY fields['transaction_id'] ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT currency, count(*) AS payment_count, count(*) - count(*) FILTER (isfinite(amount)) AS unusable_count,
       {finite_sum("amount")} AS total_amount
FROM kept GROUP BY currency"""
