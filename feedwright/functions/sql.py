"""Quoting and small building blocks for SQL expressions."""

import datetime
import decimal
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Quotes and backslashes end or alter a literal, and "${...}" is substituted before parsing.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f\x7f]")


def identifier(name: str) -> str:
    """Quote a column name so that it can contain dots, spaces and keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python scalar as a SQL literal. A ``datetime`` is treated as timezone-naive."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"CAST('{value!r}' AS DOUBLE)"
        case decimal.Decimal():
            return f"{value:f}BD"
        case str():
            return (
                "'"
                + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
                + "'"
            )
        case datetime.datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first matching ``(condition, result)`` pair."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build a null-safe IN predicate, where ``None`` in ``choices`` matches null. Never returns null."""
    choices = list(choices)
    in_list = ", ".join(literal(choice) for choice in choices if choice is not None)
    predicates = (
        [f"({value} IS NOT NULL AND {value} IN ({in_list}))"] if in_list else []
    )
    if None in choices:
        predicates.append(f"{value} IS NULL")
    return f"({' OR '.join(predicates) or 'FALSE'})"


def once(value: str) -> str:
    """Wrap ``value`` as a select-list entry that downstream filters reuse rather than recompute.

    Catalyst's predicate pushdown moves a filter below a projection by inlining the column's whole
    expression once per reference, which would repeat a parse several times per row. A generator
    blocks the pushdown, and a one-element explode is very cheap.
    """
    return f"explode(array({value}))"


def bind_variable(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within the expression ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]
