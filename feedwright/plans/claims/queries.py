"""Claims jobs that read a directory of landing tables. Jobs that write data use a new workspace."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.quality import write_split
from feedwright.plans.claims import (
    check_digit,
    corrections,
    diagnostics,
    feed,
    ledger,
    load,
    models,
    provider_history,
    providers,
    repairs,
    reports,
    upkeep,
)
from feedwright.sinks.migration import Migration
from feedwright.sinks.tables import append
from feedwright.sources.tables import read_landing
from feedwright.workspace import Workspace

VALIDATED_COLUMNS = ("line_id", *feed.LAYOUT.names, feed.ERROR_COLUMN)


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into a typed row. Malformed lines become placeholder rows with the parse error."""
    return feed.parse(feed.data_lines(_read_lines(spark, data_dir))).select(
        *VALIDATED_COLUMNS
    )


def validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each data line, write valid and error rows separately, and return both with any rule violations."""
    validated = feed.validate(feed.data_lines(_read_lines(spark, data_dir))).select(
        *VALIDATED_COLUMNS
    )
    valid, errors = write_split(
        validated, feed.ERROR_COLUMN, Workspace(spark).path("claims")
    )
    return valid.union(errors)


def derived_columns(
    spark: SparkSession, data_dir: str, source: str = "claims_inbox"
) -> DataFrame:
    """Return each data line's parsed service date, amount tier and source label."""
    claims = feed.with_derived_columns(
        feed.parse(feed.data_lines(_read_lines(spark, data_dir))), source
    )
    return claims.select(
        "line_id",
        "amount",
        "service_date",
        feed.SERVICE_DAY_COLUMN,
        "amount_tier",
        "_source_file",
    )


def npi_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the NPI check digit of each successfully parsed line."""
    parsed = feed.parse(feed.data_lines(_read_lines(spark, data_dir))).filter(
        f"{feed.ERROR_COLUMN} IS NULL"
    )
    return check_digit.with_check_digit(parsed.select("line_id", "provider_npi"))


def with_current_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid claim, enriched with its provider's current name and specialty."""
    provider_table = Workspace(spark).register(
        "providers", _read_providers(spark, data_dir)
    )
    claims = _read_valid_claims(spark, data_dir).select(
        "line_id", "claim_id", "provider_npi"
    )
    # All claims are joined; the 1% sample is only used to detect hot keys.
    return providers.enrich_current(
        claims,
        provider_table,
        feed.parse(_read_lines(spark, data_dir).sample(0.01, seed=0)),
    )


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider ids that are missing or duplicated in the lookup, with affected claim counts."""
    return providers.audit_lookup(
        _read_valid_claims(spark, data_dir), _read_providers(spark, data_dir)
    )


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and failed lines per delivered file."""
    return diagnostics.file_quality(_read_lines(spark, data_dir))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's error rate, with an alert if it is far above the sender's baseline."""
    return diagnostics.detect_quality_alerts(_read_lines(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's claim line count against the control total in its trailer."""
    return diagnostics.control_totals(_read_lines(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejection reasons per sender."""
    return diagnostics.summarize_errors(_read_lines(spark, data_dir))


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring patterns in lines that fail to parse."""
    return diagnostics.failure_patterns(_read_lines(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 25 rejected lines per error type."""
    return diagnostics.review_sample(_read_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six raw fields so the layout can be verified before use."""
    return diagnostics.profile_columns(_read_lines(spark, data_dir))


def observed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feed's delimiter, fields and types, tolerating malformed lines."""
    return diagnostics.infer_feed_layout(_read_lines(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the column orders and extra columns in each sender's headers, with validation results per layout."""
    return diagnostics.summarize_header_layouts(_read_lines(spark, data_dir))


def column_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the values in each file section match its column order or indicate a different one."""
    return diagnostics.audit_column_orders(_read_lines(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery under a different name."""
    return diagnostics.find_resent_files(_read_lines(spark, data_dir))


def resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims delivered more than once, as duplicates or corrections."""
    return reports.resubmissions(_read_valid_claims(spark, data_dir))


def tier_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid claim counts and amounts by amount tier and provider specialty."""
    return reports.tier_by_specialty(
        _read_valid_claims(spark, data_dir), _read_providers(spark, data_dir)
    )


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by claim volume in each specialty."""
    return reports.top_providers(
        _read_valid_claims(spark, data_dir), _read_providers(spark, data_dir)
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per sender, which shows how far back late-arriving claims change partitions."""
    return reports.summarize_arrival_lag(_read_valid_claims(spark, data_dir))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount quantiles per procedure code."""
    return reports.amount_quantiles(_read_valid_claims(spark, data_dir))


def distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and providers per month from stored daily summaries."""
    table = Workspace(spark).table("daily_summaries")
    append(reports.daily_summaries(_read_valid_claims(spark, data_dir)), table)
    return reports.estimate_distinct_per_period(spark.table(table))


def week_from_partitions(
    spark: SparkSession,
    data_dir: str,
    week_start: datetime.date = datetime.date(2024, 1, 15),
) -> DataFrame:
    """Write all valid claims partitioned by service day, then aggregate one week using partition pruning."""
    table = Workspace(spark).table("claims")
    load.append_claims(_read_valid_claims(spark, data_dir), table)
    return load.compute_tier_totals(
        spark, table, week_start, week_start + datetime.timedelta(days=6)
    )


def replayed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, replay the quarantined lines, and return the outcome for each one."""
    workspace = Workspace(spark)
    table = workspace.table("claims")
    quarantine_table = workspace.table("claims_quarantine")
    upkeep.load_with_quarantine(_read_lines(spark, data_dir), table, quarantine_table)
    replayed = upkeep.replay_quarantine(spark, table, quarantine_table)
    return replayed.select("line_id", "recovered", *VALIDATED_COLUMNS[1:])


def recovered_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the service day of each valid claim with a non-standard date format."""
    return repairs.recover_service_days(_read_valid_claims(spark, data_dir))


def suggested_provider_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely lookup match for each mistyped provider id."""
    return repairs.suggest_provider_ids(
        _read_valid_claims(spark, data_dir), _read_providers(spark, data_dir)
    )


def reconciled_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what merging the feed would change in the ledger, without writing anything."""
    return ledger.reconcile(
        _read_valid_claims(spark, data_dir), _read_ledger(spark, data_dir)
    )


def merged_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a stored copy of the ledger and return the result."""
    table = Workspace(spark).table("ledger")
    ledger.create_ledger(_read_ledger(spark, data_dir), table)
    ledger.merge_claims(_read_lines(spark, data_dir), table)
    return spark.table(table)


def ledger_without_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged ledger after retracting re-sent files, which overwrite newer versions with stale ones."""
    table = Workspace(spark).table("ledger")
    lines = _read_lines(spark, data_dir)
    booked_claims = _read_ledger(spark, data_dir)
    ledger.create_ledger(booked_claims, table)
    ledger.merge_claims(lines, table)
    corrections.retract_files(
        lines, booked_claims, table, diagnostics.find_resent_files(lines)
    )
    return spark.table(table)


def migrated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the ledger to decimal amounts and required dates; return migrated and quarantined claims."""
    table = Workspace(spark).table("ledger")
    append(_read_ledger(spark, data_dir), table)
    quarantine_table = Migration(
        spark, table, ledger.MIGRATION_SCHEMA, ledger.MIGRATION_RENAMES
    ).run()
    migrated = spark.table(table).selectExpr(
        "claim_id", "'migrated' AS target", "* EXCEPT (claim_id)"
    )
    quarantined = spark.table(quarantine_table).selectExpr(
        "claim_id", "'held' AS target", "failed_fields", "amount AS held_amount"
    )
    return migrated.unionByName(quarantined, allowMissingColumns=True)


def provider_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider version with its validity period and totals for booked claims serviced in that period."""
    workspace = Workspace(spark)
    history_table = workspace.table("provider_history")
    attributed_table = workspace.table("attributed_claims")
    provider_history.write_history(_read_providers(spark, data_dir), history_table)
    append(
        provider_history.attribute_claims(_read_ledger(spark, data_dir), history_table),
        attributed_table,
    )
    return provider_history.compute_totals_per_version(
        spark, history_table, attributed_table
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed and ledger bucketed by patient, then aggregate them to one row per patient."""
    workspace = Workspace(spark)
    tables = workspace.table("feed_by_patient"), workspace.table("ledger_by_patient")
    ledger.write_bucketed_by_patient(
        _read_valid_claims(spark, data_dir), _read_ledger(spark, data_dir), *tables
    )
    return ledger.summarize_patient_history(spark, *tables)


def predicted_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active provider's specialty from their billed codes. See ``model_scores`` for accuracy."""
    return models.predict_specialties(
        _read_valid_claims(spark, data_dir), _read_providers(spark, data_dir)
    ).predictions


def expected_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each claim's amount and flag outliers. See ``model_scores`` for the prediction error."""
    return models.predict_amounts(_read_valid_claims(spark, data_dir)).predictions


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the specialty and amount models on held-out rows against a constant baseline."""
    claims = _read_valid_claims(spark, data_dir)
    specialty_fit = models.predict_specialties(claims, _read_providers(spark, data_dir))
    return models.build_scorecard(
        {"specialty": specialty_fit, "amount": models.predict_amounts(claims)}
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "claim_lines")


def _read_valid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_valid_claims(_read_lines(spark, data_dir))


def _read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "providers")


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "claim_ledger")
