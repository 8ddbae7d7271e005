"""Payment jobs that read from a directory of landing tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.payments import reports
from feedwright.sources.tables import read_landing


def expected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's transaction id, amount and currency as raw strings."""
    return reports.expected_fields(
        _read_payments(spark, data_dir).select("record_id", "fields")
    )


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each record to the payment schema, matching normalized keys and reporting validation errors."""
    return reports.conform_payments(_read_payments(spark, data_dir))


def key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that contain each key."""
    return reports.count_records_per_key(_read_payments(spark, data_dir))


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total amount of deduplicated payments per currency."""
    return reports.compute_currency_totals(_read_payments(spark, data_dir))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "payment_dicts")
