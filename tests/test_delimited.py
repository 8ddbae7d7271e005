"""Tests for parsing and validating delimited lines. The malformed lines are synthetic."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from feedwright.operators.delimited import (
    BlankPolicy,
    Field,
    Layout,
    parse_audited,
    parse_strict,
)
from feedwright.operators.quality import (
    Rule,
    check_rules,
    quality_counts,
    split_errors,
    write_split,
)
from feedwright.plans.claims import feed
from feedwright.plans.staff import files
from tests.support import in_order, collect_sorted_rows

INT_ERROR_PREFIX = "invalid literal for int() with base 10: "
FLOAT_ERROR_PREFIX = "could not convert string to float: "


def collect_by_line(df, *columns):
    return {row[0]: row[1:] for row in collect_sorted_rows(df, "line", *columns)}


def test_claims_are_parsed_or_flagged_with_first_parse_error(frame):
    sentinel_row = ("_UNPARSEABLE", -1, None, None, 0.0, None)
    expected = {
        " K1 |+05|1234567890|XXXXX|12.|2024-01-15|more": (
            "K1",
            5,
            "1234567890",
            "XXXXX",
            12.0,
            "2024-01-15",
            None,
        ),
        "|5|||0|": ("", 5, None, None, 0.0, None, None),
        "K2|5|n/a|ab1|-1|x": (
            "K2",
            5,
            "n/a",
            "ab1",
            -1.0,
            "x",
            "NEGATIVE_AMOUNT,INVALID_NPI,INVALID_PROCEDURE_CODE",
        ),
        "": (*sentinel_row, "PARSE_FAIL:Expected 6 fields, got 1"),
        None: (*sentinel_row, "PARSE_FAIL:Expected 6 fields, got 1"),
        "K3|x|||": (*sentinel_row, "PARSE_FAIL:Expected 6 fields, got 5"),
        "K3| x |bad||y|": (*sentinel_row, f"PARSE_FAIL:{INT_ERROR_PREFIX}'x'"),
        "K3|5||||": (*sentinel_row, f"PARSE_FAIL:{FLOAT_ERROR_PREFIX}''"),
        f"K3|5|||{'z' * 500}|": (
            *sentinel_row,
            "PARSE_FAIL:" + f"{FLOAT_ERROR_PREFIX}'{'z' * 500}"[:200],
        ),
    }
    validated_df = feed.validate(frame("line STRING", expected))
    assert (
        collect_by_line(validated_df, *feed.LAYOUT.names, feed.ERROR_COLUMN) == expected
    )
    assert (
        not validated_df.schema["claim_id"].nullable
        and not validated_df.schema["patient_id"].nullable
    )


def test_tier_lower_bounds_are_inclusive(frame):
    tiers = {
        -5.0: "low",
        99.99: "low",
        100.0: "medium",
        1e3: "high",
        1e4: "very_high",
        None: None,
    }
    amounts_df = frame("amount DOUBLE", [*tiers, float("nan")]).selectExpr(
        "*", "'2024-02-30' AS service_date"
    )
    assert dict(
        collect_sorted_rows(
            feed.with_service_day_and_tier(amounts_df), "amount", "amount_tier"
        )
    ) == tiers | {"NaN": "very_high"}


def test_payroll_error_messages_preserve_field_whitespace(frame):
    expected = {
        "ann,30,95000,more": ("ann", 30, 95000.0, None),
        " , , ": (None, None, None, None),
        "bob": (None, None, None, "Expected 3 fields, got 1"),
        "cy, 3000000000,x": (None, None, None, f"{INT_ERROR_PREFIX}' 3000000000'"),
        "dee,25,1d ": (None, None, None, f"{FLOAT_ERROR_PREFIX}'1d '"),
    }
    parsed_df = files.parse_payroll(frame("line STRING", expected))
    assert (
        collect_by_line(parsed_df, *files.PAYROLL_LAYOUT.names, files.ERROR) == expected
    )


def test_supports_custom_delimiters_types_and_field_names(frame):
    fields = (
        Field("a.b", blank=BlankPolicy.ERROR),
        Field("day", "date"),
        Field("ok", "boolean", fallback=False),
    )
    lines_df = frame(
        "line STRING", ["x.*2024-02-29.*TRUE", "x.*.*", ".*.*", "x.*2024-2-1.*"]
    )
    parsed_df = parse_audited(lines_df, Layout(".*", fields), fault_column="fault")
    assert collect_by_line(
        parsed_df, "`a.b`", "day", "ok", "fault", "_parse_error"
    ) == {
        "x.*2024-02-29.*TRUE": ("x", datetime.date(2024, 2, 29), True, None, None),
        "x.*.*": ("x", None, None, None, None),
        ".*.*": (None, None, False, "a.b", "invalid string for a.b: ''"),
        "x.*2024-2-1.*": (None, None, False, "day", "invalid date for day: '2024-2-1'"),
    }


def test_invalid_field_definitions_raise():
    with pytest.raises(ValueError, match="cannot parse"):
        Field("tags", "array<string>")
    with pytest.raises(ValueError, match="only a string"):
        Field("age", "int", BlankPolicy.KEEP)


def test_strict_load_reads_multiple_files_and_preserves_empty_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ann, 30 ,it\r\n,,\n")
    (tmp_path / "b.csv").write_text("bob,,hr,more")
    (tmp_path / "notes.txt").write_text("not a roster")
    roster_df = files.read_roster(spark, f"{tmp_path}/*.csv")
    assert collect_sorted_rows(roster_df) == in_order(
        [("ann", 30, "it"), ("", None, ""), ("bob", None, "hr")]
    )
    assert not roster_df.schema["name"].nullable


@pytest.mark.parametrize("line", ["bob,old,hr", "bob,1", ""])
def test_strict_load_fails_on_count_and_reports_malformed_line(spark, tmp_path, line):
    (tmp_path / "staff.csv").write_text(f"ann,30,it\n{line}\n")
    with pytest.raises(
        SparkRuntimeException, match=f"Malformed line in staff.csv: .*: {line}"
    ):
        files.read_roster(spark, str(tmp_path)).count()


def test_strict_parse_fails_despite_downstream_filter(frame):
    parsed_df = parse_strict(
        frame("line STRING", ["ann,30,it", "bob,old,hr"]), files.ROSTER_LAYOUT
    )
    with pytest.raises(SparkRuntimeException, match="bob,old,hr"):
        parsed_df.filter("name = 'ann' AND age > 0").collect()


def test_splits_and_counts_rows_by_quality_rules(frame, workspace):
    rules = [Rule("SMALL", "n < 3"), Rule("ODD", "n % 2 = 1")]
    validated_df = check_rules(frame("n INT", [1, 2, 4, 4, None]), rules, "why")
    for valid_df, errors_df in (
        split_errors(validated_df, "why"),
        write_split(validated_df, "why", workspace.path("out")),
    ):
        assert collect_sorted_rows(valid_df) == [(4, None), (4, None), (None, None)]
        assert collect_sorted_rows(errors_df) == [(1, "SMALL,ODD"), (2, "SMALL")]
    assert collect_sorted_rows(quality_counts(validated_df, "why")) == [(5, 3, 2)]


def test_write_split_writes_in_one_pass_without_buffering_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedwright.workspace.shared_folder", lambda _: str(tmp_path))
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows_and_check_output(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch
        # A task that buffers its input (e.g. to sort) opens no output file until it has consumed every row.
        assert any(tmp_path.rglob("part-*"))

    df = spark.range(0, 500_000, 1, 1).selectExpr(
        "id", "IF(id % 10 = 0, 'TENTH', NULL) AS why"
    )
    valid_df, errors_df = write_split(
        df.mapInArrow(count_rows_and_check_output, df.schema),
        "why",
        str(tmp_path / "out"),
    )
    assert (valid_df.count(), errors_df.count(), rows_processed.value) == (
        450_000,
        50_000,
        500_000,
    )
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")) == [
        "out/outcome=errors",
        "out/outcome=valid",
    ]
