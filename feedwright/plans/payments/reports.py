"""Extract, validate and summarize the expected fields of payment dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedwright.functions.numbers import finite_or_null, finite_sum
from feedwright.functions.sql import is_in, literal, named_columns
from feedwright.functions.text import ascii_upper, trimmed, typed
from feedwright.operators.conform import conform_to_schema
from feedwright.operators.ordering import get_latest_per_key
from feedwright.operators.reshape import project_keys

# The keys of a complete payment, and their types in the payments table.
EXPECTED_KEYS = ("transaction_id", "amount", "currency")
PAYMENT_SCHEMA = (
    "transaction_id STRING NOT NULL, amount DOUBLE NOT NULL, currency STRING"
)


def expected_fields(payments: DataFrame) -> DataFrame:
    """Replace the ``fields`` map with a column of raw values for each expected key, dropping all other keys."""
    return project_keys(payments, "fields", EXPECTED_KEYS)


def conform_payments(payments: DataFrame) -> DataFrame:
    """Conform records to the payment schema and add ``_errors``. Key matching ignores case and padding."""
    projected = project_keys(payments, "fields", EXPECTED_KEYS, respelled=True)
    return conform_to_schema(projected, PAYMENT_SCHEMA, "_errors", keep=["record_id"])


def count_records_per_key(payments: DataFrame) -> DataFrame:
    """Count the records containing each key, to show which keys are missing or dropped by ``expected_fields``."""
    entries = payments.selectExpr(
        "explode(fields) AS (field, value)", "received_at", "TRUE AS present"
    )
    # Add a placeholder row per expected key so it appears in the output even if no record contains it.
    placeholders = payments.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(literal, EXPECTED_KEYS))}))",
        "NULL",
        "NULL",
        "FALSE",
    )
    return (
        entries.union(placeholders)
        .groupBy("field")
        .agg(
            *named_columns(
                expected=is_in("field", EXPECTED_KEYS),
                present_count="count_if(present)",
                null_count="count_if(present AND value IS NULL)",
                absent_count=f"{payments.count()}L - count_if(present)",
                first_seen="min(received_at)",
            )
        )
    )


def compute_currency_totals(payments: DataFrame) -> DataFrame:
    """Compute the payment count and total amount per currency, using the latest record for each transaction."""
    normalized = (
        expected_fields(payments)
        .withColumns({name: expr(trimmed(name)) for name in ("amount", "currency")})
        .selectExpr(
            "transaction_id",
            # Records without a transaction id are never duplicates, so give each its own deduplication key.
            "IF(transaction_id IS NULL, record_id, NULL) AS anonymous_id",
            "received_at",
            "record_id",
            f"{typed('amount', 'double')} AS amount",
            f"nullif({ascii_upper('currency')}, '') AS currency",
        )
    )
    return (
        get_latest_per_key(
            normalized, ["transaction_id", "anonymous_id"], ["received_at", "record_id"]
        )
        .groupBy("currency")
        .agg(
            *named_columns(
                payment_count="count(*)",
                unusable_count=f"count(*) - count({finite_or_null('amount')})",
                total_amount=finite_sum("amount"),
            )
        )
    )
