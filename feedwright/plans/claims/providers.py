"""Enrich claims from the provider lookup, which can have duplicate or missing provider ids."""

import enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedwright.functions.sql import case_when, named_columns
from feedwright.operators.joins import lookup_join
from feedwright.sources.tables import read_columns
from feedwright.workspace import materialize

# Maps lookup column names to their names on an enriched claim.
LOOKUP_COLUMNS = {
    "npi": "provider_npi",
    "name": "provider_name",
    "specialty": "provider_specialty",
}


class Repeats(enum.StrEnum):
    """Policy for handling duplicate provider ids in the lookup."""

    MULTIPLY = "multiply"
    CURRENT = "current"
    REFUSE = "refuse"


def lookup_rows(
    spark: SparkSession,
    provider_table: str,
    duplicate_policy: Repeats = Repeats.MULTIPLY,
) -> DataFrame:
    """Read the lookup with claim column names. Depending on the policy, keep duplicates, deduplicate or raise."""
    if duplicate_policy == Repeats.CURRENT:
        return materialize(
            get_current_providers(spark.table(provider_table)).drop("lookup_rows")
        )
    lookup = read_columns(spark, provider_table, LOOKUP_COLUMNS)
    if duplicate_policy == Repeats.REFUSE:
        npi_counts = (
            lookup.filter("provider_npi IS NOT NULL").groupBy("provider_npi").count()
        )
        if duplicate := npi_counts.filter("count > 1").first():
            raise ValueError(
                f"{provider_table} has {duplicate[1]} rows for the provider {duplicate[0]}"
            )
    return lookup


def enrich(
    claims: DataFrame, provider_table: str, sample_claims: DataFrame | None = None
) -> DataFrame:
    """Add provider name and specialty from every matching lookup row.

    Duplicate providers in the lookup fan out their claims; ``enrich_current`` avoids that. Hot keys
    are detected from ``sample_claims`` if given, which is the only way to detect them for a stream.
    """
    lookup = lookup_rows(claims.sparkSession, provider_table)
    return lookup_join(claims, lookup, "provider_npi", typical_rows=sample_claims)


def get_current_providers(providers: DataFrame) -> DataFrame:
    """Deduplicate the lookup to one row per ``provider_npi``, with the original row count in ``lookup_rows``.

    Keeps the row with the latest ``updated_at``, breaking ties by name and then specialty, both ascending.
    Nulls sort last for each.
    """
    age_expr = "TIMESTAMP_NTZ '1970-01-01' - CAST(updated_at AS TIMESTAMP_NTZ)"
    sort_key = f"struct(updated_at IS NULL, {age_expr}, name IS NULL, name, specialty IS NULL, specialty)"
    return (
        providers.filter("npi IS NOT NULL")
        .groupBy("npi")
        .agg(*named_columns(best=f"min({sort_key})", lookup_rows="count(*)"))
        .selectExpr(
            "npi AS provider_npi",
            "best.name AS provider_name",
            "best.specialty AS provider_specialty",
            "lookup_rows",
        )
    )


def enrich_current(
    claims: DataFrame, provider_table: str, sample_claims: DataFrame | None = None
) -> DataFrame:
    """Add name and specialty from the provider's current row, along with a ``match_status``.

    If the lookup is too large to broadcast, hot keys are detected from ``sample_claims``.
    """
    providers = claims.sparkSession.table(provider_table).select(
        *LOOKUP_COLUMNS, "updated_at"
    )
    status_expr = case_when(
        [
            ("provider_npi IS NULL", "'no_npi'"),
            ("lookup_rows IS NULL", "'unknown'"),
            ("lookup_rows = 1", "'single'"),
        ],
        otherwise="'ambiguous'",
    )
    enriched = lookup_join(
        claims,
        get_current_providers(providers),
        "provider_npi",
        typical_rows=sample_claims,
    )
    return enriched.withColumn("match_status", expr(status_expr)).drop("lookup_rows")


def audit_lookup(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Report provider ids that are missing or duplicated in the lookup, and the extra rows ``enrich`` would produce."""
    claim_counts = claims.groupBy(col("provider_npi").alias("npi")).agg(
        *named_columns(claims="count(*)")
    )
    attrs_expr = "struct(name, specialty)"
    lookup_stats = providers.groupBy("npi").agg(
        *named_columns(
            listings="count(*)", agree=f"min({attrs_expr}) = max({attrs_expr})"
        )
    )
    problem_expr = case_when(
        [("listings IS NULL", "'missing'"), ("agree", "'duplicate'")], "'conflicting'"
    )
    return (
        claim_counts.join(lookup_stats, "npi", "full")
        .filter("npi IS NOT NULL AND listings IS DISTINCT FROM 1")
        .selectExpr(
            "npi",
            f"{problem_expr} AS problem",
            "coalesce(listings, 0) AS lookup_rows",
            "coalesce(claims, 0) AS claim_count",
            "coalesce(claims * (listings - 1), 0) AS extra_rows",
        )
    )
