"""Resolve field positions from each delimited file's headers, for sources whose column order varies.

A *header* is any line whose trimmed fields contain each layout field name exactly once, ignoring ASCII case.
It may contain extra fields, and it applies until the next header in the same file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, literal, once
from feedwright.functions.text import ascii_upper, trimmed
from feedwright.operators.asof import asof_join
from feedwright.operators.delimited import Layout

POSITIONS_COLUMN = "positions"


def find_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows whose ``line`` is a header, with the 1-based ``positions`` of the layout's fields.

    ``ignored`` lists the header's extra fields, trimmed and with ASCII letters uppercased.
    """
    # Prefilter on one field name so that very few lines need to be split.
    prefilter = f"line RLIKE {literal('(?i)' + re.escape(max(layout.names, key=len)))}"
    fields = f"transform(split({ascii_upper('line')}, {layout.pattern}), field -> {trimmed('field')})"
    names = [ascii_upper(literal(name)) for name in layout.names]
    positions = [f"INT(array_position(_fields, {name}))" for name in names]
    has_each_name_once = " AND ".join(
        f"size(array_remove(_fields, {name})) = size(_fields) - 1" for name in names
    )
    ignored = f"filter(_fields, field -> field NOT IN ({', '.join(names)})) AS ignored"
    return (
        lines.filter(prefilter)
        .selectExpr("*", f"{once(fields)} AS _fields")
        .filter(has_each_name_once)
        .selectExpr(
            "* EXCEPT (_fields)",
            f"array({', '.join(positions)}) AS {POSITIONS_COLUMN}",
            ignored,
        )
    )


def assign_header_positions(
    lines: DataFrame,
    layout: Layout,
    file_column: str = "file_name",
    order: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Drop header rows and add each remaining line's field ``positions`` for ``delimited.parse_audited``.

    ``order`` lists non-null columns that uniquely order the lines in a file. The applicable header's value for each
    is added as ``header_<name>``. Before a file's first header these are null and the layout's field order is
    used. Only headers are shuffled by file, so a large file stays distributed across the tasks that read it.
    """
    line_order = [identifier(name) for name in order]
    header_order = [identifier(f"header_{name}") for name in order]
    headers = find_headers(
        lines.select(identifier(file_column), *line_order, "line"), layout
    )
    header_positions = headers.selectExpr(
        identifier(file_column),
        *(f"{a} AS {b}" for a, b in zip(line_order, header_order)),
        POSITIONS_COLUMN,
    )
    is_header = " AND ".join(f"{a} <=> {b}" for a, b in zip(line_order, header_order))
    positions = f"coalesce({POSITIONS_COLUMN}, sequence(1, {len(layout.fields)})) AS {POSITIONS_COLUMN}"
    data_lines = asof_join(
        lines, header_positions, file_column, line_order, header_order
    ).filter(f"NOT ({is_header})")
    return data_lines.selectExpr(f"* EXCEPT ({POSITIONS_COLUMN})", positions)
