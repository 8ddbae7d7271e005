"""Read and load headerless, comma-delimited roster and payroll files."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import named_columns
from feedwright.operators.delimited import (
    BlankPolicy,
    Field,
    Layout,
    parse_audited,
    parse_strict,
)
from feedwright.operators.joins import lookup_join
from feedwright.sinks.tables import append
from feedwright.sources.text import read_lines
from feedwright.workspace import checkpoint

# Layouts of the two file formats, and the name of the payroll parse error column.
ROSTER_LAYOUT = Layout(
    ",",
    (
        Field("name", blank=BlankPolicy.KEEP),
        Field("age", "int"),
        Field("dept", blank=BlankPolicy.KEEP),
    ),
    quote_padding=True,
)
PAYROLL_LAYOUT = Layout(
    ",",
    (Field("name"), Field("age", "int"), Field("salary", "double")),
    quote_padding=True,
)
ERROR = "_parse_error"


def read_roster(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the roster files matching ``pattern`` into typed columns. Any malformed line fails the job."""
    return parse_strict(read_lines(spark, pattern), ROSTER_LAYOUT).select(
        *ROSTER_LAYOUT.names
    )


def parse_payroll(lines: DataFrame) -> DataFrame:
    """Add the payroll fields parsed from ``line``. Malformed lines get nulls and a ``_parse_error``."""
    return parse_audited(lines, PAYROLL_LAYOUT, error_column=ERROR)


def load_clean_files(lines: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Load each payroll file in full or not at all, and return a per-file report.

    Files with no parse errors are appended to ``table`` as typed rows. All raw lines of the other
    files go to ``quarantine_table``. Only the validation results are shuffled, not the lines.
    """
    bad_line_id_expr = f"IF({ERROR} IS NULL, NULL, line_id)"
    validation_results = checkpoint(
        parse_payroll(lines)
        .groupBy("file_name")
        .agg(
            *named_columns(
                line_count="count(*)",
                bad_lines=f"count({ERROR})",
                first_bad_line_id=f"min({bad_line_id_expr})",
                first_error=f"min_by({ERROR}, {bad_line_id_expr})",
                accepted=f"count({ERROR}) = 0",
            )
        )
    )
    flagged_lines = lookup_join(
        lines, validation_results.select("file_name", "accepted"), "file_name"
    )
    append(
        parse_payroll(flagged_lines.filter("accepted")).drop("line", "accepted", ERROR),
        table,
    )
    append(flagged_lines.filter("NOT accepted").drop("accepted"), quarantine_table)

    loaded_counts = (
        lines.sparkSession.table(table)
        .groupBy("file_name")
        .agg(*named_columns(stored="count(*)"))
    )
    report = validation_results.join(loaded_counts, "file_name", "left")
    return report.selectExpr(
        *validation_results.columns, "coalesce(stored, 0) AS rows_loaded"
    )
