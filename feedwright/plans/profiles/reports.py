"""Flatten user profiles and summarize their scores."""

from pyspark.sql import DataFrame

from feedwright.functions.numbers import finite_or_null
from feedwright.functions.sql import named_columns
from feedwright.operators.ordering import get_latest_per_key
from feedwright.operators.reshape import flatten_struct, select_paths


def flatten(profiles: DataFrame) -> DataFrame:
    """Flatten each profile's address into three columns and count its tags."""
    projected = profiles.selectExpr(
        "profile_id",
        "user_id",
        "address",
        "address IS NOT NULL AS has_address",
        "coalesce(array_size(tags), 0) AS tag_count",
    )
    return flatten_struct(projected, "address")


def get_latest_profiles(profiles: DataFrame, *paths: str) -> DataFrame:
    """Select ``paths`` from each user's latest profile. Nulls are not filled from older profiles."""
    projected = select_paths(profiles, "user_id", "updated_at", "profile_id", *paths)
    return get_latest_per_key(
        projected, ["user_id"], ["updated_at", "profile_id"]
    ).drop("updated_at", "profile_id")


def compute_score_stats(profiles: DataFrame) -> DataFrame:
    """Count users per score in the latest profiles, and compute the count, min, mean and max of finite values."""
    finite_score = finite_or_null("score")
    return (
        get_latest_profiles(profiles, "scores")
        .selectExpr("explode(scores) AS (score_name, score)")
        .groupBy("score_name")
        .agg(
            *named_columns(
                user_count="count(*)",
                finite_count=f"count({finite_score})",
                min_score=f"min({finite_score})",
                mean_score=f"avg({finite_score})",
                max_score=f"max({finite_score})",
            )
        )
    )
