"""Infer the layout of an unknown delimited feed from all of its lines.

Spark's CSV schema inference falls back to string on a single invalid value, and raw feeds always
have one. This module tolerates a small fraction of type mismatches and reports them.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from feedwright.functions import text
from feedwright.functions.sql import case_when, is_in, literal, named_columns, once
from feedwright.operators.delimited import Field, Layout
from feedwright.schemas import column_names
from feedwright.sources.text import drop_header
from feedwright.workspace import checkpoint

SEPARATORS = (",", "|", "\t", ";")

# Candidate types, narrowest first, each mapped to the value types it can represent.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp_ntz": ("timestamp_ntz",),
}
# Digits with a leading zero are codes (e.g. ZIP codes); a numeric cast would drop the zero.
_LEADING_ZERO_PATTERN = "0[0-9]+"


@dataclass(frozen=True)
class InferredLayout:
    """The inferred ``layout`` for parsing the feed, with per-field inference statistics in ``fields``."""

    layout: Layout
    fields: DataFrame


def infer_layout(
    lines: DataFrame, header: str | None = None, tolerance: float = 0.05
) -> InferredLayout:
    """Infer the separator, field count and field types from the ``line`` column.

    Uses the most common separator and field count. Each field gets the narrowest type whose mismatch rate
    among non-blank values is within ``tolerance``. ``header`` supplies field names and is excluded from the data.
    """
    lines = drop_header(lines.select("line"), header)
    separator, width = _infer_separator_and_width(lines)
    names = _resolve_field_names(header, separator, width)
    field_stats = checkpoint(
        _infer_field_types(
            _infer_value_types(lines, separator, width), tolerance
        ).selectExpr(
            "place + 1 AS position",
            f"get(array({', '.join(map(literal, names))}), place) AS field",
            f"{literal(separator)} AS separator",
            "* EXCEPT (place)",
        )
    )
    types = dict(field_stats.select("field", "data_type").collect())
    return InferredLayout(
        Layout(
            separator, tuple(Field(name, types.get(name, "string")) for name in names)
        ),
        field_stats,
    )


def _infer_separator_and_width(lines: DataFrame) -> tuple[str, int]:
    """Return the most common separator and field count. A feed with no separators has one field."""
    widths = (
        f"octet_length(line) - octet_length(replace(line, {literal(s)}, '')) + 1"
        for s in SEPARATORS
    )
    most_common = (
        lines.selectExpr(f"posexplode(array({', '.join(widths)})) AS (choice, width)")
        .filter("width > 1")
        .groupBy("choice", "width")
        .agg(*named_columns(line_count="count(*)"))
        .orderBy(desc("line_count"), "choice", "width")
        .first()
    )
    if most_common is None:
        return SEPARATORS[0], 1
    return SEPARATORS[most_common.choice], most_common.width


def _infer_value_types(lines: DataFrame, separator: str, width: int) -> DataFrame:
    """Return each value's index (``place``) and narrowest type (``kind``), skipping lines with too few fields."""
    # Overflowing casts are slow, so parse integers once, as bigint.
    non_integer_types = [
        name for name in _COMPATIBLE_TYPES if name not in _COMPATIBLE_TYPES["bigint"]
    ]
    type_expr = case_when(
        [
            ("value = ''", "NULL"),
            (
                f"startswith(value, '0') AND {text.is_full_match('value', _LEADING_ZERO_PATTERN)}",
                "'string'",
            ),
            (
                "whole IS NOT NULL",
                f"IF(whole >= {-(2**31)} AND whole < {2**31}, 'int', 'bigint')",
            ),
            *(
                (f"{text.typed('value', name)} IS NOT NULL", literal(name))
                for name in non_integer_types
            ),
        ],
        otherwise="'string'",
    )
    return (
        lines.selectExpr(
            f"{once(f'split(line, {literal(re.escape(separator))}, {width + 1})')} AS parts"
        )
        .filter(f"size(parts) >= {width}")
        .selectExpr(f"posexplode(slice(parts, 1, {width})) AS (place, raw)")
        .selectExpr("place", f"{text.trimmed('raw')} AS value")
        .selectExpr("*", f"{text.typed('value', 'bigint')} AS whole")
        .selectExpr("place", f"{once(type_expr)} AS kind")
    )


def _infer_field_types(value_types: DataFrame, tolerance: float) -> DataFrame:
    mismatch_counts = {
        name: f"count(kind) - count_if({is_in('kind', types)})"
        for name, types in _COMPATIBLE_TYPES.items()
    }
    within_tolerance = {
        name: f"count(kind) > 0 AND {mismatch_counts[name]} <= {literal(tolerance)} * count(kind)"
        for name in _COMPATIBLE_TYPES
    }
    return value_types.groupBy("place").agg(
        *named_columns(
            data_type=case_when(
                ((within_tolerance[name], literal(name)) for name in _COMPATIBLE_TYPES),
                "'string'",
            ),
            filled_count="count(kind)",
            blank_count="count_if(kind IS NULL)",
            misfit_count=case_when(
                (
                    (within_tolerance[name], mismatch_counts[name])
                    for name in _COMPATIBLE_TYPES
                ),
                "0L",
            ),
        )
    )


def _resolve_field_names(header: str | None, separator: str, width: int) -> list[str]:
    """Return names from the header if every field has a unique, non-empty one; otherwise generate numbered names."""
    header_names = [name.strip() for name in (header or "").split(separator)[:width]]
    if len(set(header_names) - {""}) == width:
        return list(column_names(header_names, taken=["line"]).values())
    return [f"field_{position}" for position in range(1, width + 1)]
