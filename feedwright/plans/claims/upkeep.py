"""Claims table maintenance: backfills, compaction and replay of rejected lines."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedwright.functions.numbers import finite_sum
from feedwright.functions.sql import case_when, named_columns
from feedwright.operators.headers import POSITIONS_COLUMN
from feedwright.operators.joins import lookup_join, null_safe_join_condition
from feedwright.operators.quality import split_errors
from feedwright.plans.claims import feed, providers
from feedwright.plans.claims.load import append_claims, service_days
from feedwright.plans.claims.repairs import repair_at_positions, repair_lines
from feedwright.sinks import revisions
from feedwright.sinks.tables import (
    append,
    append_missing,
    error_table_name,
    read_with_errors,
)
from feedwright.workspace import cached, checkpoint, materialize


def backfill(
    claims: DataFrame, table: str, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Overwrite the service day partitions from ``start_date`` to ``end_date`` with the matching ``claims``.

    The operation is idempotent and leaves other partitions unchanged. Returns a lazily evaluated report
    with the row counts before and after, and the current total amount, for each day in the table.
    """
    spark = claims.sparkSession
    day_column = feed.SERVICE_DAY_COLUMN
    before_df = checkpoint(
        spark.table(table)
        .groupBy(day_column)
        .agg(*named_columns(rows_before="count(*)"))
    )
    revisions.replace_partitions(
        claims.select(*spark.table(table).columns),
        table,
        service_days(start_date, end_date),
    )
    after_df = (
        spark.table(table)
        .groupBy(day_column)
        .agg(*named_columns(rows_after="count(*)", total_amount=finite_sum("amount")))
    )
    return (
        after_df.alias("after")
        .join(
            before_df.alias("before"),
            null_safe_join_condition("after", "before", [day_column]),
            "left",
        )
        .selectExpr(
            f"after.{day_column}",
            "coalesce(rows_before, 0) AS rows_before",
            "rows_after",
            "total_amount",
        )
    )


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Compact small files and return the row count, total amount and file counts for each service day."""
    day_column = feed.SERVICE_DAY_COLUMN
    before_df = revisions.compact(spark, table)
    after_df = (
        spark.table(table)
        .groupBy(day_column, "_metadata.file_path")
        .agg(*named_columns(file_rows="count(*)", file_amount=finite_sum("amount")))
        .groupBy(day_column)
        .agg(
            *named_columns(
                row_count="sum(file_rows)",
                total_amount="sum(file_amount)",
                files_after="count(*)",
            )
        )
    )
    return (
        after_df.alias("after")
        .join(
            before_df.alias("before"),
            null_safe_join_condition("after", "before", [day_column]),
            "left",
        )
        .selectExpr(
            f"after.{day_column}",
            "row_count",
            "total_amount",
            "files AS files_before",
            "files_after",
        )
    )


def load_with_quarantine(lines: DataFrame, table: str, quarantine_table: str) -> None:
    """Append valid claims to ``table``, and invalid raw lines with their errors to ``quarantine_table``."""
    with cached(
        feed.nullify_valid_raw_lines(feed.validate(feed.data_lines(lines)))
    ) as validated_df:
        append_claims(feed.filter_valid(validated_df), table)
        invalid_df = split_errors(validated_df, feed.ERROR_COLUMN).errors
        append(
            invalid_df.select(*lines.columns, feed.ERROR_COLUMN),
            quarantine_table,
            sparse=True,
        )


def replay_quarantine(
    spark: SparkSession, table: str, quarantine_table: str
) -> DataFrame:
    """Repair the quarantined lines and move those that are now valid into ``table``.

    Returns every revalidated line with a ``recovered`` flag. Claims are inserted once per ``line_id``
    before being removed from quarantine, so a replay is idempotent and safe to interrupt.
    """
    quarantined_df = spark.table(quarantine_table)
    repaired_df = repair_lines(
        quarantined_df.selectExpr(
            "*", "line AS raw_line", f"{feed.ERROR_COLUMN} AS raw_errors"
        )
    )
    validated_df = materialize(feed.validate(repaired_df).drop("line"))
    recovered_df, invalid_df = split_errors(validated_df, feed.ERROR_COLUMN)

    claims = feed.filter_valid(recovered_df).select(*spark.table(table).columns)
    append_missing(claims, table, ["line_id"], feed.SERVICE_DAY_COLUMN)
    raw_invalid_df = invalid_df.withColumns(
        {"line": col("raw_line"), feed.ERROR_COLUMN: col("raw_errors")}
    )
    revisions.replace_rows(
        raw_invalid_df.select(*quarantined_df.columns), quarantine_table
    )
    return validated_df.drop("raw_line", "raw_errors").withColumn(
        "recovered", col(feed.ERROR_COLUMN).isNull()
    )


def replay_errors(
    spark: SparkSession,
    table: str,
    provider_table: str | None = None,
    repeats: providers.Repeats = providers.Repeats.MULTIPLY,
) -> DataFrame:
    """Replay the error table of a replayable ``load_claim_files`` load, like ``replay_quarantine``.

    Pass the same provider lookup as the original load. Raw lines are read from the error table only, then repaired,
    revalidated and enriched, with derived columns recomputed. Both recovered and still-invalid rows reflect the
    repaired line, but keep their original ``line`` and ``first_errors``.
    """
    lookup = (
        providers.lookup_rows(spark, provider_table, repeats)
        if provider_table
        else None
    )
    errors_df = spark.table(error_table_name(table))
    if "first_errors" not in errors_df.columns:
        raise ValueError(
            f"{table} was not loaded as replayable, so its bad lines are gone"
        )
    if "provider_name" in errors_df.columns and lookup is None:
        raise ValueError(
            f"{table} was loaded with a provider lookup, which a replay needs as well"
        )
    derived_columns = (
        *feed.LAYOUT.names,
        feed.ERROR_COLUMN,
        feed.SERVICE_DAY_COLUMN,
        "amount_tier",
        *providers.LOOKUP_COLUMNS.values(),
    )
    lines = (
        errors_df.drop(*derived_columns).distinct().selectExpr("*", "line AS raw_line")
    )
    if POSITIONS_COLUMN in errors_df.columns:
        repaired_df = feed.validate_at_positions(
            repair_at_positions(lines, "unix_micros(_ingested_at) || file_path")
        )
    else:
        repaired_df = feed.validate(repair_lines(lines))
    validated_df = materialize(
        feed.with_service_day_and_tier(repaired_df)
        .drop("line")
        .withColumnRenamed("raw_line", "line")
    )
    enriched_df = (
        validated_df
        if lookup is None
        else lookup_join(validated_df, lookup, "provider_npi")
    )
    recovered_df, invalid_df = split_errors(enriched_df, feed.ERROR_COLUMN)
    append_missing(
        recovered_df.select(*spark.table(table).columns),
        table,
        ["line_id"],
        feed.SERVICE_DAY_COLUMN,
    )
    revisions.replace_rows(
        invalid_df.select(*errors_df.columns), error_table_name(table)
    )
    return validated_df.withColumn("recovered", col(feed.ERROR_COLUMN).isNull())


def read_with_status(spark: SparkSession, table: str) -> DataFrame:
    """Read a replayable load's main and error tables, adding ``status``: ``loaded``, ``recovered`` or ``errors``."""
    status_expr = case_when(
        [("target = 'errors'", "'errors'"), ("first_errors IS NULL", "'loaded'")],
        "'recovered'",
    )
    return read_with_errors(spark, table).selectExpr(
        f"{status_expr} AS status", "* EXCEPT (target)"
    )
