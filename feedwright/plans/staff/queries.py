"""Staff jobs that read from a directory of landing tables. Jobs that write rows use a new workspace."""

import logging

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.cutover import check_cutover
from feedwright.operators.delimited_shape import infer_layout
from feedwright.operators.handover import plan_cutover
from feedwright.operators.quality import write_split
from feedwright.plans.staff import employees, files, quoted
from feedwright.sources.tables import read_landing
from feedwright.workspace import Workspace

log = logging.getLogger(__name__)


def audited_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payroll lines, write valid rows and error rows with their reasons separately, and return both."""
    parsed = files.parse_payroll(_read_payroll_lines(spark, data_dir)).drop(
        "file_name", "line"
    )
    valid_df, error_df = write_split(
        parsed, files.ERROR, Workspace(spark).path("payroll")
    )
    return valid_df.union(error_df)


def quoted_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every payroll line with the quote-aware parser."""
    return quoted.parse_quoted_payroll(
        _read_payroll_lines(spark, data_dir).drop("file_name")
    )


def parser_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll lines whose result would change if the declared layout replaced the quote-aware parser."""
    lines = _read_payroll_lines(spark, data_dir)
    output_dir = Workspace(spark).path("differences")
    cutover = check_cutover(
        lines, quoted.parse_payroll_line, files.PAYROLL_LAYOUT, output_dir
    )
    log.info("Compared the payroll parsers: %s", cutover.counts)
    return cutover.differences.drop("line", "_old_error", "_new_error")


def handed_over_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote-aware parser's result for every line, using the declared layout wherever it is safe to."""
    lines = _read_payroll_lines(spark, data_dir).drop("file_name")
    cutover_plan = plan_cutover(lines, quoted.parse_payroll_line, files.PAYROLL_LAYOUT)
    log.info(
        "The parser for quotes keeps the payroll lines that hold any of %r",
        cutover_plan.marks,
    )
    parsed = cutover_plan.parse(lines, error_column=files.ERROR)
    return parsed.selectExpr(
        "line_id",
        *files.PAYROLL_LAYOUT.names,
        f"{files.ERROR} IS NOT NULL AS is_error",
        "parser",
    )


def payroll_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delimiter and field types of the headerless payroll files."""
    return infer_layout(_read_payroll_lines(spark, data_dir)).fields


def load_valid_payroll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid payroll files, quarantine the others in full, and return a per-file report."""
    workspace = Workspace(spark)
    tables = workspace.table("payroll"), workspace.table("payroll_quarantine")
    return files.load_clean_files(_read_payroll_lines(spark, data_dir), *tables)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of batches that match the schema, and record rejected batches in a table."""
    records = read_landing(spark, data_dir, "employee_tuples")
    return employees.accept_valid_batches(
        records, Workspace(spark).table("refused_loads")
    )


def record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every schema violation in the incoming employee records."""
    return employees.list_violations(read_landing(spark, data_dir, "employee_tuples"))


def upper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's ID and uppercased name."""
    employees_df = employees.with_upper_name(read_landing(spark, data_dir, "employees"))
    return employees_df.select("emp_id", "name_upper")


def _read_payroll_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "payroll_lines")
