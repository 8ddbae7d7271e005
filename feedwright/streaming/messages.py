"""Streaming jobs for a topic with at-least-once, out-of-order delivery.

Messages arrive days late and can be redelivered at any time, so no watermark is safe, and without
one Spark's state store would hold an entry for every message ever seen. These jobs look up earlier
messages in their own tables instead, reading only the day partitions that a batch touches and,
within those, only the relevant offsets or hours.
"""

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.numbers import finite_sum
from feedwright.functions.sql import is_in, named_columns
from feedwright.operators.ordering import get_latest_per_key
from feedwright.plans.messages import decoding
from feedwright.sinks.revisions import replace_partitions, replace_rows
from feedwright.sinks.tables import (
    append,
    append_missing,
    create_empty_table,
    error_table_name,
    suffixed_table_name,
    get_partition_values,
)
from feedwright.streaming.runner import Progress, Running, append_stream, for_each_batch
from feedwright.workspace import cached

COMPACT_AFTER_FILES = 1000

# A redelivery is an exact duplicate, so it lands in the same partition as the first delivery.
_SENT_DAY = "sent_day"
# Avoid date_trunc: it converts through the session time zone, where DST skips some hours.
_SENT_HOUR = f"CAST({_SENT_DAY} AS TIMESTAMP_NTZ) + hour(sent_at) * INTERVAL 1 HOUR"
# Also store the hour as an integer, because integer filters are reliably pushed down to Parquet statistics.
_HOUR_NUMBER = "24 * unix_date(CAST(hour_start AS DATE)) + hour(hour_start)"


def start_decoding(
    messages: DataFrame, table: str, progress: Progress, table_format: str = "parquet"
) -> Running:
    """Append one decoded row per delivery, including redeliveries. Restarts do not add duplicates."""
    return append_stream(_decode_messages(messages), table, progress, table_format)


def start_with_dead_letters(
    messages: DataFrame, table: str, progress: Progress, table_format: str = "parquet"
) -> Running:
    """Like ``start_decoding``, but route undecodable messages to ``<table>_errors`` with their raw bytes.

    Once the topic's retention expires, this is the only copy available for reprocessing.
    """
    decoded_df, undecodable_df = decoding.split_undecodable(messages)
    return append_stream(
        decoded_df, table, progress.of("valid"), table_format
    ).alongside(
        lambda: append_stream(
            undecodable_df, error_table_name(table), progress.of("errors"), table_format
        )
    )


def start_deduplication(messages: DataFrame, table: str, progress: Progress) -> Running:
    """Write each decoded message to ``table`` exactly once, partitioned by the day it was sent."""
    decoded_df = _with_sent_day(_decode_messages(messages))
    create_empty_table(decoded_df, table, [_SENT_DAY])

    def write_batch(batch_df: DataFrame) -> None:
        append_missing(
            batch_df.distinct(), table, decoding.MESSAGE_ID_COLUMNS, _SENT_DAY
        )

    return for_each_batch(decoded_df, write_batch, [table], progress)


def start_hourly_totals(messages: DataFrame, table: str, progress: Progress) -> Running:
    """Maintain the count and total amount of distinct messages by sent hour and action.

    Each batch appends its new messages to the narrow table ``<table>_log``, whose files are sorted by hour.
    Totals for the affected hours are then recomputed from the log, and only their day partitions are
    overwritten, so an interrupted or replayed batch never double counts.
    """
    log_table = suffixed_table_name(table, "log")
    amounts_df = decoding.with_amount_value(decoding.decode(messages))
    hourly_df = _with_sent_day(amounts_df).selectExpr(
        "*", f"{_SENT_HOUR} AS hour_start"
    )
    log_columns = (
        *decoding.MESSAGE_ID_COLUMNS,
        "hour_start",
        "action",
        "amount_value",
        _SENT_DAY,
    )
    log_df = hourly_df.selectExpr(*log_columns, f"{_HOUR_NUMBER} AS hour_number")
    create_empty_table(log_df, log_table, [_SENT_DAY])
    create_empty_table(_hourly_totals(log_df), table, [_SENT_DAY])

    def write_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df.distinct()) as distinct_df:
            append_missing(
                distinct_df,
                log_table,
                decoding.MESSAGE_ID_COLUMNS,
                _SENT_DAY,
                sort_by=["hour_number"],
            )
            day_filter = is_in(_SENT_DAY, get_partition_values(distinct_df, _SENT_DAY))
            hours = get_partition_values(distinct_df, "hour_number")
        unchanged_df = spark.table(table).filter(
            f"{day_filter} AND NOT {is_in(_HOUR_NUMBER, hours)}"
        )
        recomputed_df = _hourly_totals(
            spark.table(log_table).filter(
                f"{day_filter} AND {is_in('hour_number', hours)}"
            )
        )
        replace_partitions(unchanged_df.unionByName(recomputed_df), table, day_filter)

    return for_each_batch(log_df, write_batch, [table, log_table], progress)


def start_latest_per_key(
    messages: DataFrame,
    table: str,
    progress: Progress,
    compact_after_files: int = COMPACT_AFTER_FILES,
) -> Running:
    """Maintain the latest message per key in ``table``; read it with ``read_current_values``.

    Messages without a key or with an unreadable value are ignored. A null value deletes its key and
    is retained as a tombstone, so that an older, late-arriving message cannot restore the key.

    Each batch only appends its own latest row per key; duplicates from a replay do not change any value.
    Compaction drops superseded rows once the file count has doubled since the last compaction and is at
    least ``compact_after_files``, so the amortized rewrite cost per batch does not grow with the table.
    """
    valid_filter = "message_key IS NOT NULL AND (is_readable OR is_deletion)"
    changes_df = decoding.decode(messages).filter(valid_filter).drop("is_readable")
    create_empty_table(changes_df, table)
    compacted_file_count = _count_files(messages.sparkSession, table)

    def write_batch(batch_df: DataFrame) -> None:
        nonlocal compacted_file_count
        spark = batch_df.sparkSession
        append(_latest_per_key(batch_df), table)
        if _count_files(spark, table) >= max(
            compact_after_files, 2 * compacted_file_count
        ):
            replace_rows(_latest_per_key(spark.table(table)), table)
            compacted_file_count = _count_files(spark, table)

    return for_each_batch(changes_df, write_batch, [table], progress)


def read_current_values(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest value of each non-deleted key in a table written by ``start_latest_per_key``."""
    return (
        _latest_per_key(spark.table(table))
        .filter("NOT is_deletion")
        .select(
            "message_key",
            "sent_at",
            *decoding.MESSAGE_ID_COLUMNS,
            "user_id",
            "action",
            "amount",
        )
    )


def _latest_per_key(changes_df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        changes_df, ["message_key"], ["sent_at", *decoding.MESSAGE_ID_COLUMNS]
    )


def _count_files(spark: SparkSession, table: str) -> int:
    spark.catalog.refreshTable(table)
    return len(spark.table(table).inputFiles())


def _decode_messages(messages: DataFrame) -> DataFrame:
    return decoding.decode(messages).drop("is_readable", "is_deletion")


def _with_sent_day(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.selectExpr("*", f"CAST(sent_at AS DATE) AS {_SENT_DAY}")


def _hourly_totals(log_df: DataFrame) -> DataFrame:
    aggregations = named_columns(
        message_count="count(*)", total_amount=finite_sum("amount_value")
    )
    return log_df.groupBy(_SENT_DAY, "hour_start", "action").agg(*aggregations)
