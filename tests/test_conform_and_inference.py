"""Tests for schema conformance and delimited layout inference. The invalid values are synthetic."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from feedwright.operators.conform import conform_to_schema
from feedwright.operators.delimited import Field, Layout, parse_audited
from feedwright.operators.delimited_shape import infer_layout
from tests.support import in_order, collect_sorted_rows

TARGET_SCHEMA = (
    "id INT NOT NULL, day DATE, size BIGINT, note STRING, tags ARRAY<STRING>"
)
SOURCE_SCHEMA = "size DOUBLE, extra INT, day STRING, id STRING, Note STRING"


def test_conform_matches_columns_by_name_and_casts_losslessly(frame):
    rows = [
        (2.0, 1, " 2024-02-29 ", "+7", "x"),
        (1.5, 2, "2024-2-9", " ", "x"),
        (float("nan"), 3, "", str(2**31), "x"),
    ]
    conformed_df = conform_to_schema(
        frame(SOURCE_SCHEMA, rows), TARGET_SCHEMA, "error", keep=["extra"]
    )
    assert conformed_df.dtypes[1:-1] == frame(TARGET_SCHEMA, []).dtypes
    assert collect_sorted_rows(conformed_df) == [
        (1, 7, datetime.date(2024, 2, 29), 2, None, None, None),
        (2, None, None, None, None, None, "id:required,day:unfit,size:unfit"),
        (3, None, None, None, None, None, "id:unfit,size:unfit"),
    ]


def test_conform_without_error_column_raises_on_invalid_row_even_for_count(frame):
    assert conform_to_schema(frame("id BIGINT", [1, 2]), TARGET_SCHEMA).count() == 2
    with pytest.raises(SparkRuntimeException, match="id:unfit"):
        conform_to_schema(frame("id BIGINT", [1, 2**40]), TARGET_SCHEMA).count()


def test_conform_fails_fast_on_unsafe_cast(frame):
    with pytest.raises(TypeError, match="tags"):
        conform_to_schema(frame("tags STRING", []), TARGET_SCHEMA)


def test_inferred_layout_parses_all_but_malformed_lines(frame):
    header = "id;full name;zip;big;price;ok;seen;void"
    valid_lines = [
        f"{i};a, b;{i * 7:05};{2**31 + i};{i / 4};TRUE;2024-01-01 10:00:00; "
        for i in range(60)
    ]
    lines_df = frame(
        "line STRING", [header, *valid_lines, "x;;;;;;;", "cut;short", None]
    )
    inferred = infer_layout(lines_df, header)
    expected_types = [
        "int",
        "string",
        "string",
        "bigint",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
    ]
    assert [field.type for field in inferred.layout.fields] == expected_types
    assert inferred.layout.separator == ";" and inferred.layout.names[1].startswith(
        "full_name"
    )
    assert collect_sorted_rows(inferred.fields.filter("position = 1")) == [
        (1, "id", ";", "int", 61, 0, 1)
    ]
    assert parse_audited(lines_df, inferred.layout).filter(
        "_parse_error IS NULL"
    ).count() == len(valid_lines)
    assert infer_layout(lines_df, header, tolerance=0).layout.fields[0] == Field("id")


@pytest.mark.parametrize("lines, type_name", [([], "string"), (["1", "2", ""], "int")])
def test_infers_single_field_for_lines_without_separator(frame, lines, type_name):
    assert infer_layout(frame("line STRING", lines)).layout == Layout(
        ",", (Field("field_1", type_name),)
    )


def test_header_with_duplicate_names_falls_back_to_default_names(frame):
    fields_df = infer_layout(
        frame("line STRING", ["a\ta", "1\t2"]), header="a\ta"
    ).fields
    assert collect_sorted_rows(fields_df, "field", "data_type") == in_order(
        [("field_1", "int"), ("field_2", "int")]
    )
