"""Reports on valid claims. Each takes the output of ``feed.parse_valid_claims`` or a table with that schema.

Claims are aggregated by provider before the lookup join, so high-volume providers do not
skew the join.
"""

from pyspark.sql import DataFrame

from feedwright.functions.numbers import finite_sum, is_finite
from feedwright.functions.sql import case_when, named_columns
from feedwright.operators.ordering import top_per_group
from feedwright.plans.claims import feed
from feedwright.plans.claims.providers import get_current_providers

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 8 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def tier_by_specialty(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the claim count and total amount by amount tier and current provider specialty."""
    return (
        claims.groupBy("provider_npi", "amount_tier")
        .agg(*named_columns(claims="count(*)", amount=finite_sum("amount")))
        .join(get_current_providers(providers), "provider_npi", "left")
        .groupBy("amount_tier", "provider_specialty")
        .agg(*named_columns(claim_count="sum(claims)", total_amount="sum(amount)"))
    )


def top_providers(
    claims: DataFrame, providers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top providers by claim count in each specialty, with patient counts and total amounts."""
    totals_df = claims.groupBy("provider_npi").agg(
        *named_columns(
            claim_count="count(*)",
            patient_count="count(DISTINCT patient_id)",
            total_amount=finite_sum("amount"),
        )
    )
    enriched_df = totals_df.join(get_current_providers(providers), "provider_npi")
    ranked_df = top_per_group(
        enriched_df, ["provider_specialty"], "claim_count DESC, provider_npi", limit
    )
    return ranked_df.select(
        "provider_specialty",
        "position",
        "provider_npi",
        "provider_name",
        *totals_df.columns[1:],
    )


def summarize_arrival_lag(claims: DataFrame) -> DataFrame:
    """Summarize each sender's claims, bucketed by the number of days between service and arrival."""
    bucket_expr = case_when(
        [
            ("lag IS NULL", "'no_date'"),
            ("lag < 0", "'future'"),
            ("lag <= 7", "'week'"),
            ("lag <= 30", "'month'"),
        ],
        otherwise="'older'",
    )
    lag_expr = f"datediff(CAST(arrived_at AS DATE), {feed.SERVICE_DAY_COLUMN}) AS lag"
    return (
        claims.selectExpr("sender_id", feed.SERVICE_DAY_COLUMN, lag_expr)
        .groupBy("sender_id", *named_columns(bucket=bucket_expr))
        .agg(
            *named_columns(
                claim_count="count(*)",
                service_days=f"count(DISTINCT {feed.SERVICE_DAY_COLUMN})",
                max_lag="max(lag)",
            )
        )
    )


def resubmissions(claims: DataFrame) -> DataFrame:
    """Return claim IDs delivered more than once. One version means exact duplicates; more mean corrections."""
    delivery_struct = f"struct({', '.join(feed.DELIVERY_ORDER)}, amount)"
    return (
        claims.filter("claim_id != ''")
        .groupBy(*feed.LAYOUT.names)
        .agg(
            *named_columns(
                copies="count(*)",
                earliest=f"min({delivery_struct})",
                newest=f"max({delivery_struct})",
            )
        )
        .groupBy("claim_id")
        .agg(
            *named_columns(
                deliveries="sum(copies)",
                versions="count(*)",
                first_line_id="min(earliest).line_id",
                last_line_id="max(newest).line_id",
                first_amount="min(earliest).amount",
                last_amount="max(newest).amount",
            )
        )
        .filter("deliveries > 1")
    )


def amount_quantiles(claims: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 amounts per procedure code."""
    quantiles_expr = (
        f"percentile_approx(amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        claims.filter(is_finite("amount"))
        .groupBy("procedure_code")
        .agg(
            *named_columns(
                claim_count="count(*)",
                min_amount="min(amount)",
                p50=f"{quantiles_expr}[0]",
                p90=f"{quantiles_expr}[1]",
                p99=f"{quantiles_expr}[2]",
                max_amount="max(amount)",
            )
        )
    )


def daily_summaries(claims: DataFrame) -> DataFrame:
    """Return the claim count and HyperLogLog sketches of patients and providers for each service day."""
    return claims.groupBy(feed.SERVICE_DAY_COLUMN).agg(
        *named_columns(
            claim_count="count(*)",
            patients=f"hll_sketch_agg(patient_id, {SKETCH_BITS})",
            providers=f"hll_sketch_agg(provider_npi, {SKETCH_BITS})",
        )
    )


def estimate_distinct_per_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct patients and providers per month and overall (``all``) from daily summaries.

    The input may contain summaries of the same day from multiple loads; these are merged like any other rows.
    """
    agg_columns = named_columns(
        claim_count="coalesce(sum(claim_count), 0)",
        patients_est="hll_sketch_estimate(hll_union_agg(patients))",
        providers_est="hll_sketch_estimate(hll_union_agg(providers))",
    )
    month_expr = f"coalesce(left(CAST({feed.SERVICE_DAY_COLUMN} AS STRING), 7), 'none')"
    monthly_df = summaries.groupBy(*named_columns(period=month_expr)).agg(*agg_columns)
    return monthly_df.union(
        summaries.select(*named_columns(period="'all'"), *agg_columns)
    )
