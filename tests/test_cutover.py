"""Tests for comparing two parsers before a cutover, using synthetic payroll lines."""

import pytest

from feedwright.operators.cutover import CutoverCounts, check_cutover, compare_parsers
from feedwright.plans.staff.files import PAYROLL_LAYOUT, ROSTER_LAYOUT
from feedwright.plans.staff.quoted import PAYROLL_SCHEMA, parse_payroll_line
from tests.support import (
    fail_first_attempt,
    in_order,
    get_physical_plan,
    collect_sorted_rows,
)

MATCHING_LINES = ["ann,30,1.5", ",,", "bob,1,nan", "short", "cy,old,1", None]
MISMATCHED_LINES = {
    '"dee",1,nan': ("changed", "name"),
    '"a,1,2,b",3,': ("changed", "name,age,salary"),
    '"",1,2': ("changed", "name"),
    '"Eve, Jr.",4,5': ("newly_rejected", None),
    '"open,1,2': ("newly_accepted", None),
}


@pytest.fixture
def lines(frame):
    return frame(
        "line STRING", [*MATCHING_LINES, *MISMATCHED_LINES, *MISMATCHED_LINES]
    ).selectExpr("*", "'extra' AS name")


def test_mismatches_are_reported_and_counted_once_despite_retries(lines, tmp_path):
    cutover = check_cutover(
        fail_first_attempt(lines.repartition(3)),
        parse_payroll_line,
        PAYROLL_LAYOUT,
        str(tmp_path / "out"),
    )
    expected = [
        (line, "extra", *outcome) for line, outcome in MISMATCHED_LINES.items()
    ] * 2
    assert collect_sorted_rows(
        cutover.differences, "line", "name", "change", "changed_fields"
    ) == in_order(expected)
    assert cutover.counts == CutoverCounts(
        16, 3, 2, 2, 6, {"name": 6, "age": 2, "salary": 2}
    )
    rejected = cutover.differences.filter("change = 'newly_rejected'").first()
    assert (
        rejected.old_name,
        rejected.old_age,
        rejected.new_name,
        rejected.new_age,
    ) == ("Eve, Jr.", 4, None, None)


def test_comparison_parses_each_line_once_without_join_or_shuffle(
    spark, lines, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)

    def parse_and_count(line: str):
        call_count.add(1)
        return parse_payroll_line(line)

    cutover = check_cutover(
        lines, parse_and_count, PAYROLL_LAYOUT, str(tmp_path / "out")
    )
    assert (
        cutover.differences.count() == 10
        and call_count.value == cutover.counts.compared == 16
    )
    plan = get_physical_plan(
        compare_parsers(lines, parse_and_count, PAYROLL_LAYOUT).filter(
            "change IS NOT NULL"
        )
    )
    assert (
        "Join" not in plan
        and "Exchange" not in plan
        and plan.count("split(coalesce(") <= 1
    )


@pytest.mark.parametrize("parser", [PAYROLL_LAYOUT, parse_payroll_line])
def test_identical_parsers_have_no_differences(lines, tmp_path, parser):
    cutover = check_cutover(
        lines, parser, parser, str(tmp_path / "out"), PAYROLL_SCHEMA
    )
    assert (
        cutover.counts.is_safe
        and cutover.counts.compared == 16
        and cutover.differences.isEmpty()
    )


def test_numeric_comparison_is_by_value_and_null_safe(frame):
    expected = {
        "0.0 -0.0": None,
        "nan nan": None,
        "1 1.0": None,
        " ": None,
        "nan ": "n",
        " 0": "n",
        "inf -inf": "n",
    }

    def make_parser(index: int):
        return lambda line: (
            float(token) if (token := line.split(" ")[index]) else None,
        )

    comparison_df = compare_parsers(
        frame("line STRING", expected), make_parser(0), make_parser(1), "n DOUBLE"
    )
    assert (
        dict(collect_sorted_rows(comparison_df, "line", "changed_fields")) == expected
    )


def test_empty_input_is_safe_and_mismatched_or_missing_schemas_raise(lines, tmp_path):
    counts = check_cutover(
        lines.limit(0), parse_payroll_line, PAYROLL_LAYOUT, str(tmp_path / "out")
    ).counts
    assert counts.compared == 0 and counts.is_safe
    with pytest.raises(ValueError, match="same fields"):
        compare_parsers(lines, ROSTER_LAYOUT, PAYROLL_LAYOUT)
    with pytest.raises(ValueError, match="only under a schema"):
        compare_parsers(lines, parse_payroll_line, parse_payroll_line)


def test_compare_parsers_supports_streaming(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "pay.csv").write_text("\n".join(MISMATCHED_LINES))
    stream_df = spark.readStream.text(str(tmp_path / "in"))
    writer = compare_parsers(
        stream_df, parse_payroll_line, PAYROLL_LAYOUT, column="value"
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    actual = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "value", "change", "changed_fields"
    )
    assert actual == in_order(
        [(line, *outcome) for line, outcome in MISMATCHED_LINES.items()]
    )
