"""Profile jobs that read from a directory of landing tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.profiles import reports
from feedwright.sources.tables import read_landing


def flat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile with its address flattened into columns."""
    return reports.flatten(read_landing(spark, data_dir, "user_profiles"))


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each score in the users' latest profiles."""
    return reports.compute_score_stats(read_landing(spark, data_dir, "user_profiles"))
