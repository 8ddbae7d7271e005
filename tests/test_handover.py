"""Tests for cutting over from a Python parser to a declarative layout, using synthetic payroll lines."""

import pytest

from feedwright.operators.custom import map_records
from feedwright.operators.handover import CutoverPlan, plan_cutover
from feedwright.plans.staff.files import PAYROLL_LAYOUT
from feedwright.plans.staff.quoted import PAYROLL_SCHEMA, parse_payroll_line
from tests.support import collect_sorted_rows

MATCHING_LINES = ["ann,30,1.5", "bob,1,nan", "short", "cy,old,1", ",,", "an,1,5"] * 5
MISMATCHED_LINES = ['"ann",30,1.5', '"bob, ann",1,5', '"ann,1,5', "\U0001f600ann,1,5"]
OUTCOME_COLUMNS = ("name", "age", "salary", "_parse_error IS NULL")


@pytest.mark.parametrize(
    "max_marks, marks, handed_over",
    [(2, '"\U0001f600', len(MATCHING_LINES)), (1, None, 0)],
)
def test_cutover_preserves_parse_results(frame, max_marks, marks, handed_over):
    def parse_lenient(line):
        return parse_payroll_line((line or ",,").replace("\U0001f600", ""))

    lines_df = frame("raw STRING", [*MATCHING_LINES, *MISMATCHED_LINES, "", None])
    plan = plan_cutover(lines_df, parse_lenient, PAYROLL_LAYOUT, "raw", max_marks)
    assert plan.marks == marks
    parsed_df = plan.parse(
        lines_df.selectExpr("*", "'extra' AS name", "'extra' AS parser"), "raw"
    )
    expected_df = map_records(lines_df, "raw", parse_lenient, PAYROLL_SCHEMA)
    assert collect_sorted_rows(
        parsed_df.selectExpr(*OUTCOME_COLUMNS)
    ) == collect_sorted_rows(expected_df.selectExpr(*OUTCOME_COLUMNS))
    assert parsed_df.filter("parser = 'new'").count() == handed_over


def test_matching_parsers_need_no_fallback_chars_and_new_mismatches_are_detected(frame):
    plan = plan_cutover(
        frame("line STRING", MATCHING_LINES), parse_payroll_line, PAYROLL_LAYOUT
    )
    next_batch_df = frame("line STRING", [*MATCHING_LINES, MISMATCHED_LINES[0]])
    assert plan.marks == "" and collect_sorted_rows(
        plan.unforeseen(next_batch_df), "line"
    ) == [(MISMATCHED_LINES[0],)]
    assert (
        CutoverPlan(parse_payroll_line, PAYROLL_LAYOUT, '"')
        .unforeseen(next_batch_df)
        .isEmpty()
    )
