"""Validate business rules, and split or count rows by their error column. A null error marks a valid row."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedwright.functions.sql import case_when, identifier, literal, named_columns
from feedwright.workspace import materialize, temporary_workspaces


@dataclass(frozen=True)
class Rule:
    """A validation rule that fails when the SQL condition ``broken_when`` is true. A null result passes."""

    code: str
    broken_when: str


class ValidationResult(NamedTuple):
    """The valid and invalid rows of a feed. Both DataFrames retain all input columns."""

    valid: DataFrame
    errors: DataFrame


def check_rules(df: DataFrame, rules: Sequence[Rule], error_column: str) -> DataFrame:
    """Set ``error_column`` to the comma-separated codes of each row's failed rules, in rule order.

    Rows that already have an error keep it and are not checked, because their values are unreliable.
    """
    error = identifier(error_column)
    branches = [(f"{error} IS NOT NULL", error)] if error_column in df.columns else []
    if rules:
        codes = ", ".join(
            f"IF({rule.broken_when}, {literal(rule.code)}, NULL)" for rule in rules
        )
        any_failed = " OR ".join(f"({rule.broken_when})" for rule in rules)
        branches.append((any_failed, f"concat_ws(',', {codes})"))
    return df.withColumn(
        error_column, expr(case_when(branches, "CAST(NULL AS STRING)"))
    )


def split_errors(df: DataFrame, error_column: str) -> ValidationResult:
    """Lazily split ``df`` into valid and invalid rows. Evaluating both results computes ``df`` twice."""
    error = identifier(error_column)
    return ValidationResult(
        df.filter(f"{error} IS NULL"), df.filter(f"{error} IS NOT NULL")
    )


def write_split(df: DataFrame, error_column: str, output_dir: str) -> ValidationResult:
    """Write valid and invalid rows under a new ``output_dir``, computing ``df`` once, and read both back.

    Rows are staged in a temporary columnar copy, then written to ``outcome=valid`` and ``outcome=errors``.
    This lets each task stream its rows, whereas a write partitioned by outcome would buffer and sort them all.
    """
    paths = [f"{output_dir}/outcome={outcome}" for outcome in ValidationResult._fields]
    with temporary_workspaces():
        for outcome_df, path in zip(split_errors(materialize(df), error_column), paths):
            outcome_df.write.parquet(path)
    return ValidationResult(
        *(df.sparkSession.read.schema(df.schema).parquet(path) for path in paths)
    )


def quality_counts(
    df: DataFrame, error_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count total, valid and error records in one pass, overall or per group."""
    error = identifier(error_column)
    return df.groupBy(*by).agg(
        *named_columns(
            total_records="count(*)",
            valid_records=f"count(*) - count({error})",
            error_records=f"count({error})",
        )
    )
