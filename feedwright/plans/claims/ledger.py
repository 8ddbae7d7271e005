"""Reconcile and merge the claims feed into the ledger, which holds one row per booked claim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from feedwright.functions.numbers import finite_sum
from feedwright.functions.sql import case_when, is_in, named_columns
from feedwright.operators.joins import (
    find_hot_keys,
    lookup_join,
    get_shuffle_partitions,
)
from feedwright.operators.ordering import get_latest_per_key
from feedwright.operators.quality import Rule, check_rules, write_split
from feedwright.plans.claims import feed
from feedwright.sinks.revisions import upsert
from feedwright.sinks.tables import (
    append,
    append_missing,
    error_table_name,
    suffixed_table_name,
)
from feedwright.workspace import Workspace, cached, temporary_workspaces

CLAIM_VALUE_COLUMNS = (
    "patient_id",
    "provider_npi",
    "procedure_code",
    "amount",
    "service_date",
)
CHANGE_COLUMN = "change"
CLAIM_ID_REQUIRED_RULE = Rule("MISSING_CLAIM_ID", "claim_id = ''")

# Target schema (decimal amounts, required dates) and column renames for the ledger migration.
MIGRATION_SCHEMA = (
    "claim_id STRING NOT NULL, patient_id STRING NOT NULL, npi STRING, procedure_code STRING,"
    " amount DECIMAL(7,2), service_date DATE NOT NULL, currency STRING"
)
MIGRATION_RENAMES = {"provider_npi": "npi"}


def to_ledger_rows(claims: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project valid claims onto the ledger schema, using the arrival time as ``loaded_at``."""
    return claims.selectExpr(
        "claim_id",
        *CLAIM_VALUE_COLUMNS[:-1],
        f"{feed.SERVICE_DAY_COLUMN} AS service_date",
        "arrived_at AS loaded_at",
        *extra_exprs,
    )


def get_latest_versions(claims: DataFrame) -> DataFrame:
    """Return the latest version of each claim with a non-empty id, in the ledger schema."""
    ledger_rows = to_ledger_rows(claims.filter("claim_id != ''"), "line_id")
    return get_latest_per_key(ledger_rows, ["claim_id"], ["loaded_at", "line_id"]).drop(
        "line_id"
    )


def create_ledger(booked_claims: DataFrame, table: str) -> None:
    """Write booked claims to a merge target table, with a column for each row's last merge outcome."""
    append(booked_claims.withColumn(CHANGE_COLUMN, lit("kept")), table)


def merge_claims(lines: DataFrame, table: str) -> None:
    """Validate raw lines and upsert the latest valid version of each claim into the ledger ``table``.

    Invalid lines and claims without an id are not merged; each is written once to ``<table>_errors``.
    The merge is idempotent and safe to interrupt. Lines from retracted files are skipped.
    """
    lines = feed.data_lines(lines)
    if lines.sparkSession.catalog.tableExists(get_retraction_table_name(table)):
        lines = (
            mark_retracted(lines, table)
            .filter("is_retracted IS NULL")
            .drop("is_retracted")
        )
    validated = check_rules(
        feed.validate(lines), [CLAIM_ID_REQUIRED_RULE], feed.ERROR_COLUMN
    )
    change_column = (
        CHANGE_COLUMN
        if CHANGE_COLUMN in lines.sparkSession.table(table).columns
        else None
    )
    with temporary_workspaces():
        staging_path = Workspace(lines.sparkSession).path("judged")
        valid, errors = write_split(
            feed.nullify_valid_raw_lines(validated), feed.ERROR_COLUMN, staging_path
        )
        append_missing(errors, error_table_name(table), ["line_id"])
        # Booked rows have no delivery value, so any version from the feed takes precedence.
        versions = to_ledger_rows(
            feed.filter_valid(valid),
            f"struct({', '.join(feed.DELIVERY_ORDER)}) AS delivery",
        )
        upsert(versions, table, ["claim_id"], ["delivery"], change_column)


def get_retraction_table_name(table: str) -> str:
    """Return the name of the table that lists each ``file_name`` retracted from a ledger."""
    return suffixed_table_name(table, "retracted")


def mark_retracted(lines: DataFrame, table: str) -> DataFrame:
    """Add ``is_retracted``: true for lines from files retracted from the ledger, otherwise null."""
    retracted_files = lines.sparkSession.table(get_retraction_table_name(table))
    return lookup_join(
        lines,
        retracted_files.selectExpr("file_name", "TRUE AS is_retracted"),
        "file_name",
    )


def reconcile(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each claim's latest version against the ledger as new, same or changed, and list changed fields."""
    diff_exprs = ", ".join(
        f"IF(feed.{name} <=> ledger.{name}, NULL, '{name}')"
        for name in CLAIM_VALUE_COLUMNS
    )
    status_expr = case_when(
        [("is_new", "'new'"), ("differing = ''", "'same'")], "'changed'"
    )
    return (
        get_latest_versions(claims)
        .alias("feed")
        .join(ledger.alias("ledger"), expr("feed.claim_id = ledger.claim_id"), "left")
        .selectExpr(
            "feed.claim_id",
            "ledger.claim_id IS NULL AS is_new",
            f"concat_ws(',', {diff_exprs}) AS differing",
            "feed.amount AS feed_amount",
            "ledger.amount AS ledger_amount",
        )
        .selectExpr(
            "claim_id",
            f"{status_expr} AS status",
            "IF(is_new OR differing = '', NULL, differing) AS changed_fields",
            "feed_amount",
            "ledger_amount",
        )
    )


def write_bucketed_by_patient(
    claims: DataFrame,
    ledger: DataFrame,
    feed_table: str,
    ledger_table: str,
    num_buckets: int | None = None,
) -> None:
    """Write feed and ledger claims to tables bucketed identically by patient, so they join without a shuffle.

    One task reads a whole bucket, so hot keys (patients with more than a bucket's share of rows) go to
    the ``busy = true`` partition of both tables, which can be read with a non-bucketed scan.
    """
    num_buckets = num_buckets or get_shuffle_partitions(claims)
    with cached(to_ledger_rows(claims)) as feed_claims:
        patient_ids = feed_claims.select("patient_id").union(
            ledger.select("patient_id")
        )
        is_hot_expr = is_in(
            "patient_id",
            find_hot_keys(patient_ids, "patient_id", max(1 / num_buckets, 1e-4)),
        )
        for df, table in ((feed_claims, feed_table), (ledger, ledger_table)):
            bucket_expr = f"pmod(hash(patient_id), {num_buckets})"
            bucketed = df.selectExpr(
                "*", f"{is_hot_expr} AS busy", f"{bucket_expr} AS _bucket"
            )
            writer = (
                bucketed.hint("rebalance", "_bucket")
                .drop("_bucket")
                .write.partitionBy("busy")
            )
            writer.bucketBy(num_buckets, "patient_id").sortBy("patient_id").saveAsTable(
                table, "parquet"
            )


def summarize_patient_history(
    spark: SparkSession, feed_table: str, ledger_table: str
) -> DataFrame:
    """Aggregate claim counts, amounts and service date range per patient from ``write_bucketed_by_patient`` tables."""

    def aggregate_by_patient(table: str, is_hot: bool) -> DataFrame:
        # Grouping by anything other than the bare bucket column makes Spark use a non-bucketed scan.
        group_key = "CAST(patient_id AS DECIMAL(20))" if is_hot else "patient_id"
        return (
            spark.table(table)
            .filter("busy" if is_hot else "NOT busy")
            .groupBy(*named_columns(patient_id=group_key))
            .agg(
                *named_columns(
                    claims="count(*)",
                    amount=finite_sum("amount"),
                    first_service="min(service_date)",
                    last_service="max(service_date)",
                )
            )
        )

    regular_totals, hot_key_totals = (
        aggregate_by_patient(feed_table, is_hot)
        .alias("feed")
        .join(
            aggregate_by_patient(ledger_table, is_hot).alias("ledger"),
            "patient_id",
            "full",
        )
        .selectExpr(
            "CAST(patient_id AS BIGINT) AS patient_id",
            "coalesce(feed.claims, 0) AS feed_claims",
            "coalesce(ledger.claims, 0) AS ledger_claims",
            "coalesce(feed.amount, 0D) AS feed_amount",
            "coalesce(ledger.amount, 0D) AS ledger_amount",
            "least(feed.first_service, ledger.first_service) AS first_service",
            "greatest(feed.last_service, ledger.last_service) AS last_service",
        )
        for is_hot in (False, True)
    )
    return regular_totals.union(hot_key_totals)
