"""Streaming ingestion of claim lines and files.

A stream has no first line to inspect, so these jobs drop the lines that equal the standard header.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.quality import ValidationResult, quality_counts, split_errors
from feedwright.plans.claims import feed, providers
from feedwright.sinks.tables import (
    create_empty_table,
    error_table_name,
    read_with_errors,
)
from feedwright.sources.streams import stream_lines
from feedwright.sources.text import drop_header
from feedwright.streaming.runner import Progress, Running, append_stream, upsert_stream


@dataclass(frozen=True)
class ClaimStream:
    """Appends valid claims to ``output_table``, partitioned by service date, and invalid lines to its error table.

    Each table is written by a separate query with its own checkpoint, so stopping between writes
    cannot lose or duplicate rows: whichever query is behind catches up on restart.
    The trade-off is that both queries parse the lines.

    Providers that are hot keys in ``typical_lines``, such as a previous day's lines, are spread across
    multiple tasks to mitigate join skew. This affects only performance, not the result.
    """

    lines: DataFrame
    source: str
    output_table: str
    progress: Progress
    table_format: str = "parquet"
    provider_table: str | None = None
    typical_lines: DataFrame | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        output_table: str,
        progress: Progress,
        **options
    ) -> "ClaimStream":
        """Load the text files in a folder incrementally; each row keeps its ``file_name``.

        The checkpoint tracks which files have been loaded, so each run reads only new ones.
        """
        return cls(
            stream_lines(spark, folder), folder, output_table, progress, **options
        )

    def start(self) -> Running:
        validation_result = self._outcome()
        return self.start_valid(validation_result).alongside(
            lambda: self.start_errors(validation_result)
        )

    def start_valid(self, validation_result: ValidationResult | None = None) -> Running:
        valid_df = (validation_result or self._outcome()).valid
        progress = self.progress.of("valid")
        return append_stream(
            valid_df,
            self.output_table,
            progress,
            self.table_format,
            [feed.SERVICE_DAY_COLUMN],
        )

    def start_errors(
        self, validation_result: ValidationResult | None = None
    ) -> Running:
        errors_df = (validation_result or self._outcome()).errors
        progress = self.progress.of("errors")
        return append_stream(
            errors_df, error_table_name(self.output_table), progress, self.table_format
        )

    def rows_per_file(self) -> DataFrame:
        """Count the ``valid_rows`` and ``error_rows`` per file in the output and error tables."""
        stored_df = read_with_errors(self.lines.sparkSession, self.output_table)
        return quality_counts(stored_df, feed.ERROR_COLUMN, ["file_name"]).selectExpr(
            "file_name", "valid_records AS valid_rows", "error_records AS error_rows"
        )

    def _outcome(self) -> ValidationResult:
        validated_df = feed.validate(drop_header(self.lines, feed.LAYOUT.header))
        claims_df = feed.with_derived_columns(validated_df.drop("line"), self.source)
        if self.provider_table:
            sample_df = (
                None
                if self.typical_lines is None
                else feed.sample_claims(self.typical_lines)
            )
            claims_df = providers.enrich(claims_df, self.provider_table, sample_df)
        return split_errors(claims_df, feed.ERROR_COLUMN)


def start_load(
    lines: DataFrame,
    table: str,
    progress: Progress,
    provider_table: str | None = None,
    typical_lines: DataFrame | None = None,
) -> Running:
    """Append landed claim lines to a claims table and its error table, each exactly once."""
    return ClaimStream(
        lines, "claim_lines", table, progress, "parquet", provider_table, typical_lines
    ).start()


def start_quality_counts(lines: DataFrame, table: str, progress: Progress) -> Running:
    """Maintain running counts of total, valid and invalid lines per sender and arrival day.

    There is no watermark, so late data is always counted toward its day. The state holds one row
    per sender and day, and each micro-batch rewrites only the day partitions whose counts changed.
    """
    group_keys = ["sender_id", "arrival_day"]
    validated_df = feed.validate(drop_header(lines, feed.LAYOUT.header))
    counts_df = quality_counts(
        validated_df.selectExpr("*", "CAST(arrived_at AS DATE) AS arrival_day"),
        feed.ERROR_COLUMN,
        group_keys,
    )
    create_empty_table(counts_df, table, ["arrival_day"])
    return upsert_stream(counts_df, table, progress, group_keys)
