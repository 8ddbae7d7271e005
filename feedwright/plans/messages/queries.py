"""Message jobs that read from a directory of landing tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.messages import decoding, reports
from feedwright.sources.tables import read_landing

DECODED_COLUMNS = (
    *decoding.MESSAGE_ID_COLUMNS,
    "message_key",
    "user_id",
    "action",
    "amount",
)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivered message into a string key and typed payload fields."""
    return decoding.decode(_read_messages(spark, data_dir)).select(*DECODED_COLUMNS)


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps, redeliveries, tombstones and undecodable values per partition."""
    return reports.audit_offsets(_read_messages(spark, data_dir))


def spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by the payer's city."""
    return reports.compute_spend_by_city(
        _read_messages(spark, data_dir), read_landing(spark, data_dir, "user_profiles")
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group of users connected by shared devices."""
    return reports.find_identity_groups(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "topic_messages")
