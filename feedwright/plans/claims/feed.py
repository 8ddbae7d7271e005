"""What a claim line means: its layout, its business rules and the columns derived from it."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from feedwright.functions.text import DATE, is_full_match
from feedwright.operators.column_order import MatchCriteria, bind_by_values
from feedwright.operators.delimited import BlankPolicy, Field, Layout, parse_audited
from feedwright.operators.derive import Tiers, with_audit_columns, with_date, with_tier
from feedwright.operators.headers import POSITIONS_COLUMN, assign_header_positions
from feedwright.operators.quality import Rule, check_rules
from feedwright.sources.text import drop_header, find_header

# The claim format: its fields, the values of an unparseable line's row, its rules and its tiers.
LAYOUT = Layout(
    "|",
    (
        Field("claim_id", blank=BlankPolicy.KEEP, fallback="_UNPARSEABLE"),
        Field("patient_id", "bigint", BlankPolicy.ERROR, fallback=-1),
        Field("provider_npi"),
        Field("procedure_code"),
        Field("amount", "double", BlankPolicy.ERROR, fallback=0.0),
        Field("service_date"),
    ),
)
HEADER_PREFIX = "claim_id"
ERROR_COLUMN = "_parse_errors"
PARSE_FAILURE = "PARSE_FAIL"
FIELD_PATTERNS = {
    "provider_npi": "[0-9]{10}",
    "procedure_code": "[A-Z0-9]{5}",
    "service_date": DATE,
}
RULES = (
    Rule("NEGATIVE_AMOUNT", "amount < 0"),
    Rule(
        "INVALID_NPI",
        f"NOT {is_full_match('provider_npi', FIELD_PATTERNS['provider_npi'])}",
    ),
    Rule(
        "INVALID_PROCEDURE_CODE",
        f"NOT {is_full_match('procedure_code', FIELD_PATTERNS['procedure_code'])}",
    ),
)
AMOUNT_TIERS = Tiers([(100, "low"), (1000, "medium"), (10000, "high")], top="very_high")

SERVICE_DAY_COLUMN = "service_date_parsed"
IS_PARSE_FAILURE = f"startswith({ERROR_COLUMN}, '{PARSE_FAILURE}:')"
# Of several deliveries of a claim, the one that is greatest in these columns is the newest.
DELIVERY_ORDER = ("arrived_at", "line_id")


def data_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """A table of claim lines without its headers: the lines equal to a first line that is one.

    Passing the ``header``, where it is known, saves the two jobs that look for it.
    """
    return drop_header(
        lines, find_header(lines, HEADER_PREFIX) if header is None else header
    )


def parse(lines: DataFrame, fault_column: str | None = None) -> DataFrame:
    """Add the claim fields to each ``line``; one that does not parse gets the fallbacks and why."""
    return parse_audited(
        lines, LAYOUT, "line", ERROR_COLUMN, f"{PARSE_FAILURE}:", fault_column
    )


def validate(lines: DataFrame, fault_column: str | None = None) -> DataFrame:
    """Parse each ``line`` and list the rules it breaks. ``_parse_errors`` is null if it is valid."""
    return check_rules(parse(lines, fault_column), RULES, ERROR_COLUMN)


def validate_by_header(
    lines: DataFrame,
    file: str = "file_name",
    order: Sequence[str] = ("line_no",),
    by_values: bool = False,
) -> DataFrame:
    """Like ``validate``, with the fields read from where the header in force puts them. Headers give no row.

    ``by_values`` overrules a missing or wrong header where the values show another order, and adds ``binding``.
    """
    bound = assign_header_positions(lines, LAYOUT, file, order)
    if by_values:
        bound = bind_by_values(
            bound,
            LAYOUT,
            [file, *(f"header_{name}" for name in order)],
            MatchCriteria(FIELD_PATTERNS),
        )
    return validate_at_positions(bound)


def validate_at_positions(lines: DataFrame) -> DataFrame:
    """Like ``validate``, for lines that each have the ``positions`` of their fields."""
    parsed = parse_audited(
        lines,
        LAYOUT,
        "line",
        ERROR_COLUMN,
        f"{PARSE_FAILURE}:",
        positions_column=POSITIONS_COLUMN,
    )
    return check_rules(parsed, RULES, ERROR_COLUMN)


def sample_claims(lines: DataFrame) -> DataFrame:
    """One line in a hundred, parsed: enough to tell which providers are busy."""
    return parse(lines.sample(0.01, seed=0))


def with_service_day_and_tier(claims: DataFrame) -> DataFrame:
    """Add the service day, which is null for an impossible date, and the ``amount_tier``."""
    dated = with_date(claims, "service_date", SERVICE_DAY_COLUMN)
    return with_tier(dated, "amount", AMOUNT_TIERS, "amount_tier")


def with_derived_columns(
    claims: DataFrame, source: str, ingested_at: datetime.datetime | None = None
) -> DataFrame:
    """Add the audit columns of a run that reads ``source``, the service day and the tier."""
    return with_service_day_and_tier(with_audit_columns(claims, source, ingested_at))


def nullify_valid_raw_lines(judged: DataFrame) -> DataFrame:
    """Blank out the raw ``line`` of valid rows, which would only double their size in a cache."""
    return judged.withColumn("line", expr(f"IF({ERROR_COLUMN} IS NULL, NULL, line)"))


def filter_valid(judged: DataFrame) -> DataFrame:
    """The valid rows of a result of ``validate``, classified, without their raw text."""
    valid = judged.filter(f"{ERROR_COLUMN} IS NULL").drop("line")
    return with_service_day_and_tier(
        valid.withColumn(ERROR_COLUMN, lit(None).cast("string"))
    )


def parse_valid_claims(lines: DataFrame, header: str | None = None) -> DataFrame:
    """The valid claims in a table of raw lines, repeats included. For ``header``, see ``data_lines``."""
    return filter_valid(validate(data_lines(lines, header)))
