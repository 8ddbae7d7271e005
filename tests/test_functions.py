"""Tests for scalar expressions, using synthetic edge-case strings."""

import datetime
import decimal
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedwright.functions import json, numbers, text
from feedwright.functions.sql import identifier, is_in, literal, named_columns
from feedwright.schemas import column_names, compare_schemas
from tests.support import in_order, collect_sorted_rows

# Limit the number of examples: each is a whole column of values and runs one Spark job.
few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
tokens = st.lists(
    st.lists(
        st.sampled_from(
            [
                *"0123456789",
                *"+-.eE_dx",
                " ",
                "\t",
                "\x1c",
                "\x85",
                "\xa0",
                "\u3000",
                "\u200b",
                "\x01",
            ]
        )
        | st.sampled_from(
            [
                "nan",
                "INF",
                "Infinity",
                "٧",
                "\xe9",
                "~",
                "\n",
                "2147483647",
                "\U0001f600",
            ]
        ),
        max_size=5,
    ).map("".join),
    min_size=150,
    max_size=300,
)


def parse_with_python(token: str, target_type: type):
    """Parse a token in Python, returning None if it is invalid or has underscores, non-ASCII digits or whitespace."""
    try:
        return target_type(token) if re.fullmatch(r"[!-^`-~]+", token) else None
    except ValueError:
        return None


@few_examples
@given(tokens)
def test_trimming_and_numeric_parsing_match_python(frame, values):
    result_df = frame("t STRING", values).selectExpr(
        "t", text.trimmed("t"), text.typed("t", "double"), text.typed("t", "int")
    )
    parsed_ints = {value: parse_with_python(value, int) for value in values}
    assert collect_sorted_rows(
        result_df.toDF("t", "trimmed", "double", "int")
    ) == in_order(
        [
            (
                v,
                v.strip(),
                parse_with_python(v, float),
                parsed_ints[v] if abs(parsed_ints[v] or 0) < 2**31 else None,
            )
            for v in values
        ]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_requires_exact_format_and_valid_date(spark, frame, ansi):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01",
        "0000-01-01",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T",
        "",
        None,
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        result = collect_sorted_rows(
            frame("t STRING", valid + invalid).selectExpr(
                "t", f"{text.typed('t', 'date')} AS d"
            )
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert dict(result) == {
        value: datetime.date.fromisoformat(value) for value in valid
    } | dict.fromkeys(invalid)


def test_literals_and_identifiers_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\u0041",
        "${spark.app.name}",
        "line\nbreak\0",
        "\U0001f600",
        "",
        None,
        True,
        -5,
        0.1,
    ]
    values += [decimal.Decimal("-1.50"), float("inf")]
    values += [datetime.date(2024, 1, 2), datetime.datetime(2024, 3, 10, 2, 30, 0, 7)]
    columns = [
        f"{literal(value)} AS {identifier(f'a.`b {i}')}"
        for i, value in enumerate(values)
    ]
    row = spark.range(1).selectExpr(*columns).first()
    assert list(row) == values
    assert row.__fields__[0] == "a.`b 0"


def test_is_in_is_null_safe(frame):
    result_df = frame("v STRING", ["a", "b", None]).selectExpr(
        "v",
        f"{is_in('v', ['a'])} AS a",
        f"{is_in('v', ['a', None])} AS b",
        f"{is_in('v', [])} AS c",
    )
    assert collect_sorted_rows(result_df) == [
        ("a", True, True, False),
        ("b", False, False, False),
        (None, False, True, False),
    ]


def test_finite_sum_skips_nan_and_infinity(frame):
    rows = [(1, 1.5), (1, float("nan")), (1, float("-inf")), (1, 2.0), (2, None)]
    totals_df = (
        frame("k INT, v DOUBLE", rows)
        .groupBy("k")
        .agg(*named_columns(total=numbers.finite_sum("v")))
    )
    assert collect_sorted_rows(totals_df) == [(1, 3.5), (2, 0.0)]


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    seed1_expr = numbers.uniform("id", 1)
    seed2_expr = numbers.uniform("id", 2)
    min_value, max_value, mean, correlation = (
        spark.range(50_000).selectExpr(
            f"min({seed1_expr})",
            f"max({seed1_expr})",
            f"avg({seed1_expr})",
            f"corr({seed1_expr}, {seed2_expr})",
        )
    ).first()
    assert (
        0 <= min_value
        and max_value < 1
        and abs(mean - 0.5) < 0.01
        and abs(correlation) < 0.02
    )


def test_infers_json_value_types(frame):
    expected_types = {
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "20.0": "double",
        "1e3": "double",
        '"1"': "string",
        "false": "boolean",
        "[{}]": "array",
        '{"a":[]}': "struct",
        "null": None,
    }
    result_df = frame("t STRING", expected_types).selectExpr(
        "t", f"{json.json_type_of('parse_json(t)')} AS kind"
    )
    assert dict(collect_sorted_rows(result_df)) == expected_types


def test_additive_schema_changes_are_compatible(spark):
    baseline = "id BIGINT NOT NULL, tags ARRAY<STRING>"
    assert compare_schemas(
        baseline, "tags ARRAY<STRING>, extra INT, id BIGINT"
    ).compatible
    changes = compare_schemas(baseline, "ID BIGINT, tags ARRAY<INT>")
    assert (changes.missing, changes.new) == (["id"], ["ID"])
    assert changes.retyped == {"tags": ("array<string>", "array<int>")}
    assert not changes.compatible


def test_column_names_are_sanitized_and_unique_ignoring_case():
    names = column_names(
        ["rank", "Rank", "ID", "two words", "two.words", ""], taken=["id"]
    )
    assert names["rank"] == "rank"
    assert all(re.fullmatch(r"\w+", name) for name in names.values())
    assert len({name.lower() for name in names.values()} - {"id"}) == 6
