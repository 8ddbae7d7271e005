"""Derive columns from row values or ingestion metadata."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, lit

from feedwright.functions import text
from feedwright.functions.sql import case_when, identifier, literal


@dataclass(frozen=True)
class Tiers:
    """Labeled numeric ranges: ``below`` pairs exclusive upper bounds with labels, and ``top`` covers the rest."""

    below: Sequence[tuple[float, str]]
    top: str

    def label(self, value: str) -> str:
        """Return a SQL expression for the tier label of ``value``. NaN is above every bound; null yields null."""
        ranges = [
            (f"{value} < {literal(bound)}", literal(name)) for bound, name in self.below
        ]
        return case_when([*ranges, (f"{value} IS NOT NULL", literal(self.top))])


def with_tier(
    df: DataFrame, column: str, tiers: Tiers, output_column: str
) -> DataFrame:
    return df.withColumn(output_column, expr(tiers.label(identifier(column))))


def with_date(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a date column parsed from ``column`` as ``yyyy-MM-dd``. Any other text yields null."""
    return df.withColumn(output_column, expr(text.typed(identifier(column), "date")))


def with_audit_columns(
    df: DataFrame, source: str, ingested_at: datetime.datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp as ``_ingested_at`` and the run's input as ``_source_file``.

    Batch runs use one fixed timestamp so it is consistent across writes and task retries. Streams use
    the micro-batch timestamp, which Spark records and reuses when it replays that batch.
    """
    if ingested_at is None and df.isStreaming:
        timestamp = current_timestamp()
    else:
        timestamp = lit(ingested_at or datetime.datetime.now(datetime.timezone.utc))
    return df.withColumns({"_ingested_at": timestamp, "_source_file": lit(source)})
