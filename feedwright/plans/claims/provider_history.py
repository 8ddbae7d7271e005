"""SCD Type 2 provider history and point-in-time attribution of claims by service date."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.numbers import finite_sum
from feedwright.functions.sql import named_columns
from feedwright.operators.history import join_as_of, build_scd2_history
from feedwright.plans.claims.providers import LOOKUP_COLUMNS
from feedwright.sinks.revisions import create_or_replace


def write_history(providers: DataFrame, history_table: str) -> None:
    """Create or replace ``history_table`` with the SCD Type 2 history of name and specialty per ``npi``."""
    create_or_replace(
        build_scd2_history(providers, "npi", "updated_at", ["name", "specialty"]),
        history_table,
    )


def attribute_claims(booked_claims: DataFrame, history_table: str) -> DataFrame:
    """Return each booked claim once, with the provider version as of the start of its service date, or nulls."""
    history = booked_claims.sparkSession.table(history_table).withColumnsRenamed(
        LOOKUP_COLUMNS
    )
    return join_as_of(
        booked_claims, history, "provider_npi", "CAST(service_date AS TIMESTAMP_NTZ)"
    )


def compute_totals_per_version(
    spark: SparkSession, history_table: str, attributed_table: str
) -> DataFrame:
    """Return every provider version with the count and total amount of the claims attributed to it."""
    agg_exprs = {"claim_count": "count(*)", "total_amount": finite_sum("amount")}
    claims = spark.table(attributed_table).filter("version IS NOT NULL")
    totals = claims.groupBy(*named_columns(npi="provider_npi"), "version").agg(
        *named_columns(**agg_exprs)
    )
    history = spark.table(history_table)
    joined = history.join(totals, ["npi", "version"], "left")
    return joined.selectExpr(
        *history.columns, *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs)
    )
