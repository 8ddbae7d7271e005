"""Correct stored claims by rolling back loaded files and refreshing provider attributes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.numbers import finite_sum
from feedwright.functions.sql import case_when, identifier, literal, named_columns
from feedwright.functions.text import trimmed
from feedwright.operators.joins import lookup_join, null_safe_join_condition
from feedwright.operators.ordering import get_latest_per_key
from feedwright.plans.claims import feed, ledger, providers
from feedwright.sinks.edits import (
    ReplacementCounts,
    delete_matching,
    replace_matching,
    update_from_lookup,
)
from feedwright.sinks.tables import append_missing, error_table_name, read_with_errors
from feedwright.workspace import checkpoint, materialize, temporary_workspaces

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WithdrawalSummary:
    """Number of rows deleted from the claims table and the error table in one run."""

    valid_records: int
    error_records: int


def withdraw_files(
    spark: SparkSession, table: str, files: DataFrame | Sequence[str]
) -> WithdrawalSummary:
    """Delete all rows of the given source files from a claims table and its error table.

    ``files`` is a sequence of exact names or a DataFrame with a ``file_name`` column. The load must have stored each
    row's file name, as replayable and header-based loads do. Rows from other files are kept, even if they duplicate
    a deleted row, and unaffected service day partitions are not rewritten. Rerun to complete an interrupted run.
    """
    file_names = _create_file_names_df(spark, files)
    error_table = error_table_name(table)
    # Delete errors first, so a replay after an interruption cannot reload lines from these files as claims.
    error_records = (
        delete_matching(file_names, error_table)
        if spark.catalog.tableExists(error_table)
        else 0
    )
    summary = WithdrawalSummary(delete_matching(file_names, table), error_records)
    log.info("Withdrew from %s: %s", table, summary)
    return summary


def withdraw_and_compare(
    spark: SparkSession, table: str, files: DataFrame | Sequence[str]
) -> DataFrame:
    """Withdraw files and return the previous row count and remaining totals per table and service day."""
    keys = ["target", feed.SERVICE_DAY_COLUMN]
    before = checkpoint(
        read_with_errors(spark, table)
        .groupBy(*keys)
        .agg(*named_columns(rows_before="count(*)"))
    )
    withdraw_files(spark, table, files)
    metrics = {
        "rows_after": "count(*)",
        "files_after": "count(DISTINCT file_name)",
        "total_amount": finite_sum("amount"),
    }
    after = read_with_errors(spark, table).groupBy(*keys).agg(*named_columns(**metrics))
    comparison = before.alias("before").join(
        after.alias("after"), null_safe_join_condition("before", "after", keys), "left"
    )
    return comparison.selectExpr(
        "before.*", *(f"coalesce({name}, 0) AS {name}" for name in metrics)
    )


def retract_files(
    lines: DataFrame, baseline: DataFrame, table: str, files: DataFrame | Sequence[str]
) -> ReplacementCounts:
    """Roll back the given files from the ledger ``table``, as if they had never been merged.

    Deleting their rows is not enough, because they overwrote earlier versions. Each affected claim reverts to its
    latest valid version in another file, falling back to its row in ``baseline`` (the ledger before any merge), and
    is deleted if neither exists. ``lines`` holds all raw lines merged so far; only those of affected claims are
    parsed. The files' invalid lines are deleted from the error table.

    The file names are first recorded in ``<table>_retracted``, so no claim reverts to a previously retracted file,
    later merges skip these files, and any later retraction completes an interrupted one.
    """
    spark = lines.sparkSession
    retraction_table = ledger.get_retraction_table_name(table)
    with temporary_workspaces():
        append_missing(
            materialize(_create_file_names_df(spark, files).dropna().distinct()),
            retraction_table,
            ["file_name"],
        )
        if spark.catalog.tableExists(error_table_name(table)):
            delete_matching(spark.table(retraction_table), error_table_name(table))
        flagged_lines = ledger.mark_retracted(feed.data_lines(lines), table)
        retracted_claims = feed.filter_valid(
            feed.validate(flagged_lines.filter("is_retracted"))
        )
        claim_ids = materialize(
            retracted_claims.filter("claim_id != ''").select("claim_id").distinct()
        )
        restored = materialize(
            _compute_current_versions(
                claim_ids, flagged_lines.filter("is_retracted IS NULL"), baseline
            )
        )
        counts = replace_matching(
            claim_ids, restored.select(*spark.table(table).columns), table
        )
    log.info("Retracted files from %s: %s", table, counts)
    return counts


def _compute_current_versions(
    claim_ids: DataFrame, lines: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute the ledger rows for ``claim_ids`` by merging the data ``lines`` into ``baseline``."""
    id_lookup = claim_ids.selectExpr("claim_id", "TRUE AS is_wanted")
    keyed_lines = lines.selectExpr(
        "*",
        f"substring_index(line, {literal(feed.LAYOUT.separator)}, 1) AS first_field",
    )
    matched_lines, matched_baseline = (
        lookup_join(df, id_lookup, "claim_id").filter("is_wanted").drop("is_wanted")
        for df in (
            keyed_lines.selectExpr("*", f"{trimmed('first_field')} AS claim_id"),
            baseline,
        )
    )
    delivery_order = f"struct({', '.join(feed.DELIVERY_ORDER)}) AS delivery"
    versions = ledger.to_ledger_rows(
        feed.filter_valid(feed.validate(matched_lines)), delivery_order
    )
    candidates = versions.unionByName(
        matched_baseline.drop(ledger.CHANGE_COLUMN), allowMissingColumns=True
    )
    latest = get_latest_per_key(
        candidates, ["claim_id"], ["delivery"], was_booked="bool_or(delivery IS NULL)"
    )
    change_type = case_when(
        [("delivery IS NULL", "'kept'"), ("was_booked", "'updated'")], "'inserted'"
    )
    return latest.selectExpr(
        "* EXCEPT (delivery, was_booked)", f"{change_type} AS {ledger.CHANGE_COLUMN}"
    )


def _create_file_names_df(
    spark: SparkSession, files: DataFrame | Sequence[str]
) -> DataFrame:
    if isinstance(files, DataFrame):
        return files.select("file_name")
    names = [files] if isinstance(files, str) else files
    return spark.createDataFrame([(name,) for name in names], "file_name STRING")


def refresh_providers(spark: SparkSession, table: str, provider_table: str) -> int:
    """Update each stored claim with its provider's current name and specialty; return the number of rows changed.

    Providers missing from the lookup table produce nulls. Service day partitions with no stale claims are not
    rewritten. Rerun to complete an interrupted refresh. To refresh the error table too, pass its name as ``table``.
    """
    current_providers = providers.get_current_providers(
        spark.table(provider_table)
    ).drop("lookup_rows")
    updated_count = update_from_lookup(current_providers, table, "provider_npi")
    log.info("Refreshed the providers of %d rows of %s", updated_count, table)
    return updated_count


def refresh_and_compare(
    spark: SparkSession, table: str, provider_table: str, row_id: str = "line_id"
) -> DataFrame:
    """Refresh providers and return each row with its previous values and ``change`` type. ``row_id`` must be unique.

    ``change`` is ``kept`` if both values are unchanged, ``filled`` if both were null, and ``changed`` otherwise.
    """
    old_columns = ("provider_name AS old_name", "provider_specialty AS old_specialty")
    before = materialize(
        spark.table(table).selectExpr(identifier(row_id), *old_columns)
    )
    refresh_providers(spark, table, provider_table)
    change_type = case_when(
        [
            (
                "old_name <=> provider_name AND old_specialty <=> provider_specialty",
                "'kept'",
            ),
            ("old_name IS NULL AND old_specialty IS NULL", "'filled'"),
        ],
        otherwise="'changed'",
    )
    return (
        spark.table(table)
        .join(before, row_id)
        .selectExpr("*", f"{change_type} AS change")
    )
