"""Quote-aware parser for manually edited payroll lines, which may contain quoted fields."""

import re

from pyspark.sql import DataFrame

from feedwright.functions.text import NUMBER_PATTERN, INTEGER_PATTERN
from feedwright.operators.custom import map_records
from feedwright.plans.staff.files import ERROR

PAYROLL_SCHEMA = "name STRING, age INT, salary DOUBLE"

_FIELD_PATTERN = re.compile(
    r'(?:"(?P<quoted>[^"]*(?:""[^"]*)*)"|(?!")(?P<plain>[^,]*))(?P<end>,|\Z)'
)
_INTEGER_PATTERN = re.compile(INTEGER_PATTERN, re.ASCII)
_NUMBER_PATTERN = re.compile(NUMBER_PATTERN, re.ASCII)


def split_quoted(line: str) -> list[str]:
    """Split a line into fields. A quoted field may contain commas and quotes escaped by doubling."""
    fields, position = [], 0
    while field_match := _FIELD_PATTERN.match(line, position):
        quoted = field_match["quoted"]
        fields.append(
            field_match["plain"] if quoted is None else quoted.replace('""', '"')
        )
        if not field_match["end"]:
            return fields
        position = field_match.end()
    raise ValueError(
        f"The quote that opens field {len(fields) + 1} does not close at its end"
    )


def parse_payroll_line(line: str) -> tuple[str | None, int | None, float | None]:
    fields = split_quoted(line)
    if len(fields) < 3:
        raise ValueError(f"Only {len(fields)} of 3 fields")
    name, age, salary = (field.strip() for field in fields[:3])
    if age and not _INTEGER_PATTERN.fullmatch(age):
        raise ValueError(f"The age is not a whole number: {age}")
    if salary and not _NUMBER_PATTERN.fullmatch(salary):
        raise ValueError(f"The salary is not a number: {salary}")
    return name or None, int(age) if age else None, float(salary) if salary else None


def parse_quoted_payroll(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed payroll fields, ``is_error`` and ``_parse_error``."""
    parsed = map_records(lines, "line", parse_payroll_line, PAYROLL_SCHEMA, ERROR)
    return parsed.selectExpr(
        f"* EXCEPT ({ERROR})", f"{ERROR} IS NOT NULL AS is_error", ERROR
    )
