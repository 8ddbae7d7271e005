"""Delimited lines as typed rows, in native expressions that serve batch and streaming alike.

A line is split at every separator: quotes are ordinary characters and surplus fields are ignored.
For formats with quoting, see ``custom.map_records``.
"""

import enum
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwright.functions import text
from feedwright.functions.sql import case_when, identifier, literal, once

MAX_MESSAGE_CHARS = 200
FIELD_COUNT = "field count"

# The wording of error messages, which existing reports and alerts match on.
TOO_FEW_FIELDS_MESSAGE = "Expected {} fields, got "
INVALID_INTEGER_MESSAGE = "invalid literal for int() with base 10: "
INVALID_NUMBER_MESSAGE = "could not convert string to float: "


class BlankPolicy(enum.Enum):
    """What a field holds when it is empty or white space."""

    NULL = "null"
    KEEP = "the empty string"
    ERROR = "an error"


@dataclass(frozen=True)
class Field:
    """One field of a line. ``fallback`` is its value in the row of a line that fails."""

    name: str
    type: str = "string"
    blank: BlankPolicy = BlankPolicy.NULL
    fallback: object = None

    def __post_init__(self):
        if self.type != "string" and self.type not in text.TYPE_PATTERNS:
            raise ValueError(f"{self.name}: cannot parse text as {self.type}")
        if self.type != "string" and self.blank is BlankPolicy.KEEP:
            raise ValueError(f"{self.name}: only a string can stay blank")


@dataclass(frozen=True)
class Layout:
    """The fields of a line. ``quote_padding`` keeps a bad field's white space in its message."""

    separator: str
    fields: tuple[Field, ...]
    quote_padding: bool = False

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> str:
        return self.separator.join(self.names)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{identifier(field.name)} {field.type}" for field in self.fields
        )

    @property
    def pattern(self) -> str:
        """The separator as the SQL literal of a regular expression."""
        return literal(re.escape(self.separator))

    def split(self, line: str, width: str | None = None) -> str:
        """The array of a line's fields, or of its first ``width``, with any surplus together in one more element."""
        return f"split(coalesce({line}, ''), {self.pattern}, {width or len(self.fields)} + 1)"


def parse_audited(
    lines: DataFrame,
    layout: Layout,
    column: str = "line",
    error_column: str = "_parse_error",
    error_prefix: str = "",
    fault_column: str | None = None,
    positions_column: str | None = None,
) -> DataFrame:
    """Add the layout's fields to each row. No line fails the job.

    A bad line gets its fields' fallbacks and a message about its first fault in ``error_column``,
    which is null for good lines. ``fault_column`` names the field at fault, or ``FIELD_COUNT``.

    ``positions_column`` holds for each row where, from 1, the layout's fields stand in its line, which
    must reach the greatest of them. Faults are still looked for in the layout's order.
    """
    added = {}
    for i, field in enumerate(layout.fields):
        added[field.name] = f"IF(_fault IS NULL, _value{i}, NULL)"
        if field.fallback is not None:
            fallback = f"CAST({literal(field.fallback)} AS {field.type})"
            if field.blank is BlankPolicy.NULL:
                added[field.name] = f"IF(_fault IS NULL, _value{i}, {fallback})"
            else:
                added[field.name] = f"coalesce({added[field.name]}, {fallback})"
    message = f"concat({literal(error_prefix)}, left({_error_message_expr(layout)}, {MAX_MESSAGE_CHARS}))"
    added[error_column] = f"IF(_fault IS NULL, NULL, {message})"
    if fault_column:
        faults = ", ".join(map(literal, [*layout.names, FIELD_COUNT]))
        added[fault_column] = f"get(array({faults}), _fault)"
    return _parse_fields(lines, layout, column, positions_column).selectExpr(
        *_build_select_list(lines, added)
    )


def parse_strict(lines: DataFrame, layout: Layout, column: str = "line") -> DataFrame:
    """Add the layout's fields to each row, failing the job on a bad line and naming that line.

    The check is a filter, so it also runs when the caller reads no column and only counts rows.
    """
    origin = "' in ', file_name, " if "file_name" in lines.columns else ""
    line = f"coalesce({identifier(column)}, '')"
    failure = f"concat('Malformed line', {origin}': ', {_error_message_expr(layout)}, ': ', {line})"
    added = {}
    for i, field in enumerate(layout.fields):
        added[field.name] = f"IF(_fault IS NULL, _value{i}, NULL)"
        if field.type == "string" and field.blank is not BlankPolicy.NULL:
            added[field.name] = f"coalesce({added[field.name]}, '')"
    return (
        _parse_fields(lines, layout, column)
        .filter(f"IF(_fault IS NULL, TRUE, raise_error({failure}))")
        .selectExpr(*_build_select_list(lines, added))
    )


def _parse_fields(
    lines: DataFrame, layout: Layout, column: str, positions_column: str | None = None
) -> DataFrame:
    """Add each field's raw text, trimmed text and value, and the index of the first field at fault."""
    count = len(layout.fields)
    width, indices = str(count), range(count)
    if positions_column:
        positions = identifier(positions_column)
        width, indices = f"array_max({positions})", [
            f"{positions}[{i}] - 1" for i in indices
        ]
    tokens, values = [], []
    faults = [("size(_parts) < _width", str(count))]
    for i, field in enumerate(layout.fields):
        token = f"_token{i}"
        tokens.append(f"{text.trimmed(f'_raw{i}')} AS {token}")
        if field.type != "string":
            value = text.typed(token, field.type)
        else:
            value = (
                token if field.blank is BlankPolicy.KEEP else text.empty_to_null(token)
            )
        values.append(f"{value} AS _value{i}")
        if field.blank is BlankPolicy.ERROR:
            faults.append((f"_value{i} IS NULL", str(i)))
        elif field.type != "string":
            faults.append((f"_value{i} IS NULL AND {token} != ''", str(i)))
    return (
        lines.selectExpr(
            "*",
            f"{width} AS _width",
            f"{layout.split(identifier(column), width)} AS _parts",
        )
        .selectExpr(
            "*",
            *(f"get(_parts, {index}) AS _raw{i}" for i, index in enumerate(indices)),
        )
        .selectExpr("*", *tokens)
        .selectExpr("*", *values)
        .selectExpr("*", f"{once(case_when(faults))} AS _fault")
    )


def _error_message_expr(layout: Layout) -> str:
    messages = []
    for i, field in enumerate(layout.fields):
        if field.type == "string" and field.blank is not BlankPolicy.ERROR:
            continue
        if text.TYPE_PATTERNS.get(field.type) == text.INTEGER_PATTERN:
            wording = INVALID_INTEGER_MESSAGE
        elif field.type == "double":
            wording = INVALID_NUMBER_MESSAGE
        else:
            wording = f"invalid {field.type} for {field.name}: "
        shown = f"_raw{i}" if layout.quote_padding else f"_token{i}"
        messages.append(
            (f"_fault = {i}", f"concat({literal(wording)}, chr(39), {shown}, chr(39))")
        )
    before, after = map(literal, TOO_FEW_FIELDS_MESSAGE.split("{}"))
    return case_when(messages, f"concat({before}, _width, {after}, size(_parts))")


def _build_select_list(lines: DataFrame, added: dict[str, str]) -> list[str]:
    kept = [identifier(name) for name in lines.columns if name not in added]
    return kept + [f"{sql} AS {identifier(name)}" for name, sql in added.items()]
