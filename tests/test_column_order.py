"""Tests for inferring column order from values. All lines and claims are synthetic."""

import itertools
import random
import re

import pytest

from feedwright.functions.text import DATE, NUMBER_PATTERN, INTEGER_PATTERN
from feedwright.operators.column_order import (
    MatchCriteria,
    audit_column_order,
    bind_by_values,
)
from feedwright.operators.delimited import BlankPolicy, Field, Layout, parse_audited
from feedwright.operators.headers import assign_header_positions
from feedwright.plans.claims import load, upkeep
from tests.awkward import HEADER
from tests.support import in_order, get_physical_plan, collect_sorted_rows

FIELDS = (
    Field("units", "int", BlankPolicy.ERROR),
    Field("price", "double"),
    Field("day", "date"),
    Field("code"),
)
ORDERS_LAYOUT = Layout(";", FIELDS)
FIELD_PATTERNS = (INTEGER_PATTERN, NUMBER_PATTERN, DATE, "[A-Z]+")
EVIDENCE = MatchCriteria({"code": FIELD_PATTERNS[-1]}, min_percent=75, min_witnesses=4)
LINES = "file_name STRING, line_no INT, line STRING"
SECTION = ["file_name", "header_line_no"]


def brute_force_column_order(lines: list[str | None]) -> tuple[list[int], str]:
    split_lines = (
        [value.strip() for value in (line or "").split(";")] for line in lines
    )
    complete_rows = [values for values in split_lines if len(values) >= 4]
    declared_order = (0, 1, 2, 3)

    def matches_field(field_index: int, position: int) -> bool:
        values = [
            row[position] if position < len(row) else None for row in complete_rows
        ]
        matches = [
            bool(value and re.fullmatch(FIELD_PATTERNS[field_index], value))
            for value in values
            if value != "" or field_index == 0
        ]
        return 4 * sum(matches) >= 3 * len(matches)

    all_orders = itertools.permutations(
        range(max(map(len, complete_rows), default=4)), 4
    )
    valid_orders = [
        order
        for order in all_orders
        if all(matches_field(*assignment) for assignment in enumerate(order))
    ]
    if len(complete_rows) < 4 or declared_order in valid_orders:
        return [1, 2, 3, 4], "unchecked" if len(complete_rows) < 4 else "confirmed"
    swaps = [
        order
        for order in valid_orders
        if max(order) == 3 and sum(a != b for a, b in zip(order, declared_order)) == 2
    ]
    for candidates, binding in ((valid_orders, "inferred"), (swaps, "swapped")):
        if len(candidates) == 1:
            return [position + 1 for position in candidates[0]], binding
    return [1, 2, 3, 4], "doubtful"


@pytest.mark.parametrize("broadcast", [True, False])
def test_audit_matches_brute_force(request, frame, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(3)
    valid_values = ["7", "2.5", "2024-01-31", " AB\t"]
    files = {}
    for name in map(str, range(300)):
        columns = [
            *valid_values,
            *rng.choices([*valid_values, "", "?"], k=rng.choice([0, 0, 1, 2])),
        ]
        if rng.random() < 0.8:
            rng.shuffle(columns)
        noisy_rows = (
            [rng.choices([value, "", "!"], [20, 1, 1])[0] for value in columns]
            for _ in range(12)
        )
        lines = [
            ";".join(values[: rng.choices([9, 4, 2], [12, 1, 1])[0]])
            for values in noisy_rows
        ]
        files[name] = [*lines[: rng.randint(2, 12)], None]
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    audit_df = audit_column_order(
        assign_header_positions(frame(LINES, rows).repartition(3), ORDERS_LAYOUT),
        ORDERS_LAYOUT,
        SECTION,
        EVIDENCE,
    )
    expected = [
        (name, *brute_force_column_order(lines)) for name, lines in files.items()
    ]
    assert {binding for _, _, binding in expected} == {
        "unchecked",
        "confirmed",
        "inferred",
        "swapped",
        "doubtful",
    }
    assert collect_sorted_rows(
        audit_df, "file_name", "positions", "binding"
    ) == in_order(expected)


def test_audits_sections_independently_and_keeps_declared_order_when_ambiguous(frame):
    header = "units;price;day;code"
    lines = (
        ["1.5;2;2024-01-01;A"] * 4
        + [header]
        + ["2;1.5;;"] * 4
        + [header]
        + ["A;2;3;2024-01-01"] * 4
    )
    bound_df = assign_header_positions(
        frame(LINES, [("a", line_no, line) for line_no, line in enumerate(lines)]),
        ORDERS_LAYOUT,
    )
    audit_df = audit_column_order(bound_df, ORDERS_LAYOUT, SECTION, EVIDENCE)
    assert collect_sorted_rows(
        audit_df, "header_line_no", "misfits", "positions", "binding"
    ) == [
        (4, [], [1, 2, 3, 4], "confirmed"),
        (9, ["units", "day", "code"], [1, 2, 3, 4], "doubtful"),
        (None, ["units"], [2, 1, 3, 4], "inferred"),
    ]
    with pytest.raises(ValueError, match="no fields"):
        audit_column_order(
            bound_df, ORDERS_LAYOUT, SECTION, MatchCriteria({"cod": "[A-Z]+"})
        )


def test_large_file_is_not_shuffled_into_single_partition(spark):
    line_expr = "concat('AB;2024-01-01;0.5;', id) AS line"
    lines_df = spark.range(80_000, numPartitions=16).selectExpr(
        "'huge' AS file_name", "id AS line_no", line_expr
    )
    bound_df = bind_by_values(
        assign_header_positions(lines_df, ORDERS_LAYOUT),
        ORDERS_LAYOUT,
        SECTION,
        EVIDENCE,
    )
    parsed_df = parse_audited(bound_df, ORDERS_LAYOUT, positions_column="positions")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        parsed_df
    ) and "Python" not in get_physical_plan(parsed_df)
    assert parsed_df.filter("units = line_no AND code = 'AB'").count() == 80_000


def test_load_and_replay_override_wrong_header_even_when_codes_resemble_patient_ids(
    spark, table, tmp_path
):
    lines = [f"K{i}|{i}.50|1111111111|99213|{10_000 + i}|2024-01-01" for i in range(12)]
    (tmp_path / "a.txt").write_text(
        "\n".join([HEADER, *lines, "K12|$12.50|1111111111|q1234|10012|2024-01-01"])
    )
    summary = load.load_claim_files(
        spark, str(tmp_path), table, replayable=True, by_values=True
    )
    assert (summary.valid_records, summary.error_records) == (12, 1)
    upkeep.replay_errors(spark, table)
    expected = [(10_000 + i, i + 0.5, "swapped") for i in range(13)]
    assert collect_sorted_rows(
        spark.table(table), "patient_id", "amount", "binding"
    ) == in_order(expected)
