"""Batch ingestion of claim files into a claims table and an error table."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.numbers import finite_sum
from feedwright.functions.sql import identifier, literal, named_columns
from feedwright.operators.headers import POSITIONS_COLUMN
from feedwright.operators.joins import lookup_join
from feedwright.operators.quality import write_split
from feedwright.plans.claims import feed, providers
from feedwright.sinks.tables import append, error_table_name, read_with_errors
from feedwright.sources.text import (
    drop_header,
    is_header,
    read_lines_and_header,
    read_numbered_lines,
)
from feedwright.workspace import Workspace, temporary_workspaces

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Record counts for one load, taken before the enrichment join can fan out rows."""

    total_records: int
    valid_records: int
    error_records: int
    output_table: str


def load_claim_files(
    spark: SparkSession,
    input_path: str,
    output_table: str,
    table_format: str = "parquet",
    provider_table: str | None = None,
    ingested_at: datetime.datetime | None = None,
    repeats: providers.Repeats = providers.Repeats.MULTIPLY,
    replayable: bool = False,
    by_header: bool = False,
    by_values: bool = False,
) -> LoadSummary:
    """Parse, validate, add derived columns to and optionally enrich all claim files under ``input_path``.

    Valid claims are appended to ``output_table``, partitioned by service date. Invalid lines are
    appended to ``<output_table>_errors``, which is only created if there are errors. The text is read and
    parsed once, and nothing is cached. Files named ``_*`` or ``.*`` are skipped. Every run appends;
    for incremental ingestion, see ``ClaimInbox`` and ``ClaimStream``.

    ``repeats`` sets how duplicate providers in the lookup are handled. ``replayable`` keeps each row's
    ``file_name`` and gives each error row the ``line_id``, raw ``line`` and ``first_errors`` that
    ``replay_errors`` needs. ``by_header`` takes each file's column order from its own headers, and keeps
    each row's ``file_name``, ``line_no`` and ``header_line_no``; if replayable, also ``file_path`` and ``positions``.
    ``by_values`` implies ``by_header`` and first checks each column order against the values, at the cost of one or
    two extra reads. The result is stored as ``binding``; see ``column_order.audit_column_order``.
    """
    lookup = (
        providers.lookup_rows(spark, provider_table, repeats)
        if provider_table
        else None
    )
    if by_header or by_values:
        validated = feed.validate_by_header(
            read_numbered_lines(spark, input_path), "file_path", by_values=by_values
        )
        drop_columns = ("file_path", POSITIONS_COLUMN)
    else:
        validated = feed.validate(
            drop_header(*read_lines_and_header(spark, input_path, feed.HEADER_PREFIX))
        )
        drop_columns = ("file_name",)
    validated = (
        _with_replay_columns(validated)
        if replayable
        else validated.drop("line", *drop_columns)
    )
    summary = write_claims(
        feed.with_derived_columns(validated, input_path, ingested_at),
        output_table,
        table_format,
        lookup,
    )
    log.info("Loaded %s: %s", input_path, summary)
    return summary


def load_lines_by_header(
    lines: DataFrame, output_table: str, by_values: bool = False
) -> LoadSummary:
    """Run a ``by_header`` load on a DataFrame of claim lines. Rows keep the field ``positions`` used to parse them."""
    validated = feed.validate_by_header(
        lines, order=("line_no", "line_id"), by_values=by_values
    ).drop("header_line_id")
    return write_claims(
        feed.with_service_day_and_tier(feed.nullify_valid_raw_lines(validated)),
        output_table,
    )


def load_numbered_lines(
    lines: DataFrame, source: str, table: str, lookup: DataFrame | None = None
) -> LoadSummary:
    """Run a ``replayable``, ``by_header`` load on lines that ``read_numbered_lines`` read from ``source``."""
    validated = _with_replay_columns(feed.validate_by_header(lines, "file_path"))
    return write_claims(
        feed.with_derived_columns(validated, source), table, lookup=lookup
    )


def write_claims(
    validated: DataFrame,
    table: str,
    table_format: str = "parquet",
    lookup: DataFrame | None = None,
) -> LoadSummary:
    """Optionally enrich validated rows, then append valid rows to ``table`` and the rest to its error table.

    ``validated`` is computed once, into a columnar staging copy in shared storage that is removed afterwards.
    Counts come from that copy's committed files, so task retries cannot inflate them.
    """
    with temporary_workspaces():
        splits = write_split(
            validated,
            feed.ERROR_COLUMN,
            Workspace(validated.sparkSession).path("judged"),
        )
        valid_records, error_records = (df.count() for df in splits)
        valid, errors = (
            df if lookup is None else lookup_join(df, lookup, "provider_npi")
            for df in splits
        )
        append_claims(valid, table, table_format)
        if error_records:
            append(errors, error_table_name(table), table_format, sparse=True)
    return LoadSummary(
        valid_records + error_records, valid_records, error_records, table
    )


def _with_replay_columns(validated: DataFrame) -> DataFrame:
    line_id_expr = f"IF({feed.ERROR_COLUMN} IS NULL, NULL, uuid()) AS line_id"
    return feed.nullify_valid_raw_lines(validated).selectExpr(
        "*", line_id_expr, f"{feed.ERROR_COLUMN} AS first_errors"
    )


def append_claims(claims: DataFrame, table: str, table_format: str = "parquet") -> None:
    """Append to a claims table partitioned by service day."""
    append(claims, table, table_format, [feed.SERVICE_DAY_COLUMN])


def verify_load(spark: SparkSession, summary: LoadSummary) -> DataFrame:
    """Return one row with the load summary and the current row counts of the claims and error tables."""
    return read_with_errors(spark, summary.output_table).selectExpr(
        f"{summary.total_records}L AS total_records",
        f"{summary.valid_records}L AS valid_records",
        f"{summary.error_records}L AS error_records",
        "count_if(target = 'valid') AS written_valid",
        "count_if(target = 'errors') AS written_errors",
        f"{literal(summary.output_table)} AS output_table",
    )


def count_rows_per_source(spark: SparkSession, table: str) -> DataFrame:
    """Count rows in the claims and error tables per input directory and service day."""
    source_expr = "substring_index(trim(TRAILING '/' FROM _source_file), '/', -1)"
    return (
        read_with_errors(spark, table)
        .groupBy(*named_columns(source=source_expr), "target", feed.SERVICE_DAY_COLUMN)
        .agg(*named_columns(row_count="count(*)"))
    )


def compute_tier_totals(
    spark: SparkSession, table: str, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Compute claim count and total amount per service day and tier, pruning partitions outside the date range."""
    return (
        spark.table(table)
        .filter(service_days(start, end))
        .groupBy(feed.SERVICE_DAY_COLUMN, "amount_tier")
        .agg(*named_columns(claim_count="count(*)", total_amount=finite_sum("amount")))
    )


def service_days(start: datetime.date, end: datetime.date) -> str:
    """Return a SQL predicate matching service days from ``start`` to ``end``, inclusive."""
    day_column = identifier(feed.SERVICE_DAY_COLUMN)
    return f"{day_column} >= {literal(start)} AND {day_column} <= {literal(end)}"


def scan_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Report line counts, header counts and maximum line length for each claim file matching ``pattern``."""
    lines, header = read_lines_and_header(spark, pattern, feed.HEADER_PREFIX)
    return lines.groupBy("file_name").agg(
        *named_columns(
            line_count="count(*)",
            header_lines=f"count_if({is_header(header)})",
            data_lines=f"count_if(NOT {is_header(header)})",
            empty_lines="count_if(line = '')",
            max_chars="max(length(line))",
        )
    )
