"""Tests for converting Python and positional records to typed DataFrames. All records are synthetic."""

import dataclasses
import datetime
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import Row

from feedwright.operators import positional
from feedwright.plans.staff import employees
from feedwright.schemas import as_struct
from feedwright.sources import records
from feedwright.sources.python_types import SchemaViolation, make_binder
from feedwright.sources.tables import LANDING_SCHEMAS
from tests.support import in_order, collect_sorted_rows

PERSON_SCHEMA = "name STRING NOT NULL, age INT, home STRUCT<city: STRING, zip: STRING>"


class Home(NamedTuple):
    city: str | None
    zip: str | None


@dataclasses.dataclass(slots=True)
class Person:
    name: str
    age: int | None
    home: Home | None


@pytest.fixture
def rdd(spark):
    return lambda values: spark.sparkContext.parallelize(values, 2)


def test_all_record_types_bind_to_the_same_schema(spark, rdd):
    mixed_records = [
        ("tuple", 1, ("Rome", "001")),
        ["list", 2, [None, None]],
        Row(first="row", second=3, third=Row(city="Oslo", zip="002")),
        {"home": {"zip": "003"}, "name": "dict", "unexpected": object},
        Person("object", None, None),
    ]
    people_df = records.from_records(spark, rdd(mixed_records), PERSON_SCHEMA)
    assert people_df.schema == as_struct(PERSON_SCHEMA)
    assert collect_sorted_rows(people_df) == in_order(
        [
            ("tuple", 1, {"city": "Rome", "zip": "001"}),
            ("list", 2, {"city": None, "zip": None}),
            ("row", 3, {"city": "Oslo", "zip": "002"}),
            ("dict", None, {"city": None, "zip": "003"}),
            ("object", None, None),
        ]
    )


def test_audited_conversion_keeps_invalid_records_with_error_messages(spark, rdd):
    people_df = records.from_records_audited(
        spark, rdd([("ann", 1, None), ("bob", "2", None), None]), PERSON_SCHEMA
    )
    assert collect_sorted_rows(people_df) == in_order(
        [
            ("ann", 1, None, None, None),
            (
                None,
                None,
                None,
                "record.age: expected int, got str",
                "('bob', '2', None)",
            ),
            (None, None, None, "record: a value is required", "None"),
        ]
    )


@pytest.mark.parametrize(
    "schema, record, message",
    [
        (PERSON_SCHEMA, (None, 1, None), "record.name: a value is required"),
        (PERSON_SCHEMA, (7, 1, None), "record.name: expected str, got int"),
        (PERSON_SCHEMA, ("a", True, None), "record.age: expected int, got bool"),
        (
            PERSON_SCHEMA,
            ("a", 2**31, None),
            "record.age: 2147483648 is out of range for int",
        ),
        (PERSON_SCHEMA, ("a", 1), "record: expected 3 values, got 2"),
        (
            PERSON_SCHEMA,
            ("a", 1, ("Rome", 1)),
            "record.home.zip: expected str, got int",
        ),
        (PERSON_SCHEMA, "abc", "record: a str lacks the fields"),
        (PERSON_SCHEMA, None, "record: a value is required"),
        ("x DOUBLE", (1,), "record.x: expected float, got int"),
        (
            "x DATE",
            (datetime.datetime(2024, 1, 1),),
            "record.x: expected date, got datetime",
        ),
        ("x ARRAY<STRING>", ("ab",), "record.x: expected list, got str"),
        ("x MAP<STRING, DOUBLE>", ({None: 1.0},), "record.x key: a value is required"),
    ],
)
def test_binder_rejects_invalid_values_without_coercion(spark, schema, record, message):
    with pytest.raises(SchemaViolation, match=message):
        make_binder(as_struct(schema))(record)


def test_single_schema_violation_fails_the_job(spark, rdd):
    with pytest.raises(Exception, match="record.name: expected str, got int"):
        records.from_records(
            spark, rdd([("a", 1, None), (7, 1, None)]), PERSON_SCHEMA
        ).count()


def test_preserves_nulls_and_empty_collections(spark, rdd):
    values = [
        (["b", None, "b"], {"a": None, "A": np.float64(1.5)}),
        ([], {}),
        (None, None),
    ]
    df = records.from_records(
        spark, rdd(values), "tags ARRAY<STRING>, scores MAP<STRING, DOUBLE>"
    )
    assert [tuple(row) for row in df.collect()] == values


def test_converts_records_using_class_table_or_positional_schema(spark, rdd, workspace):
    people_df = records.from_objects(
        spark, rdd([Person("a", 1, Home("Rome", None))]), Person
    )
    assert (
        people_df.schema.simpleString()
        == "struct<name:string,age:bigint,home:struct<city:string,zip:string>>"
    )
    assert collect_sorted_rows(people_df) == [("a", 1, {"city": "Rome", "zip": None})]

    reference_table = workspace.register(
        "donor", spark.range(1).selectExpr("CAST(raise_error('read') AS DATE) AS day")
    )
    day = datetime.date(2024, 1, 1)
    assert collect_sorted_rows(
        records.from_records_like(spark, rdd([(day,)]), reference_table), "day"
    ) == [(day,)]

    projected_df = records.from_positions(
        spark, rdd([(1, "x", 2.5)]), {"a": 0, "z": 2}, "z DOUBLE, a BIGINT"
    )
    assert collect_sorted_rows(projected_df) == [(2.5, 1)]


def test_inference_handles_many_leading_nulls(spark, rdd):
    values = [(None, None, [])] * 500 + [("a", None, [{"k": 1.5}]), (None, 1, None)]
    df = records.from_untyped_records(spark, rdd(values), ["name", "age", "extra"])
    assert df.schema == as_struct(
        "name STRING, age BIGINT, extra ARRAY<MAP<STRING, DOUBLE>>"
    )
    assert df.count() == len(values)


def test_inference_uses_record_field_names(rdd):
    assert (
        records.infer_schema(rdd([{"b": 1}, {"a": "x"}])).simpleString()
        == "struct<a:string,b:bigint>"
    )
    rows_rdd = rdd([Row(z=True, home=Home("Rome", "1"))] * 50)
    sampled_schema = records.infer_schema(rows_rdd, sampling_ratio=0.5)
    assert sampled_schema == as_struct(
        "z BOOLEAN, home STRUCT<city: STRING, zip: STRING>"
    )


@pytest.mark.parametrize(
    "values, message",
    [
        ([("a", None), ("b", None)], "has no value"),
        ([("a", 1), ("b", 1.5)], "holds both float and int"),
        ([("a", 1), ("b",)], "holds both the fields"),
        ([], "no values"),
    ],
)
def test_inference_rejects_ambiguous_or_empty_input(rdd, values, message):
    with pytest.raises(Exception, match=message):
        records.infer_schema(rdd(values), ["name", "age"])


def test_rejected_batch_is_reported_with_first_violation(spark, frame, workspace):
    valid_record = '["a",1,1.5,true,null]'
    rows = [
        (1, 1, valid_record),
        (3, 2, "[]"),
        (2, 2, '["b","1",1,true,null]'),
        (4, 2, valid_record),
    ]
    accepted_df = employees.accept_valid_batches(
        frame(LANDING_SCHEMAS["employee_tuples"], rows), workspace.table("no")
    )
    assert collect_sorted_rows(accepted_df) == [(1, 1, "a", 1, 1.5, True, None)]
    assert collect_sorted_rows(spark.table(workspace.table("no"))) == [
        (2, 2, 2, "age", "type")
    ]


def test_json_arrays_bind_to_any_flat_schema(frame):
    arrays_df = frame("record STRING", ['[127,"2024-02-29"]', '[128,"2024-2-1"]'])
    parsed_df = positional.parse_positional_records(
        arrays_df, "record", "small TINYINT, day DATE"
    )
    violations = [
        {"field": "small", "problem": "range"},
        {"field": "day", "problem": "format"},
    ]
    assert collect_sorted_rows(parsed_df) == [
        (127, datetime.date(2024, 2, 29), []),
        (None, None, violations),
    ]


@pytest.mark.parametrize(
    "record",
    ['["x",1],7]', '["x",1],0]', '["x",1] junk', '["x",1],["y",2]', '["x",1],"'],
)
def test_rejects_positional_records_with_trailing_text(frame, record):
    parsed_df = positional.parse_positional_records(
        frame("record STRING", [record]), "record", "name STRING, age INT"
    )
    assert collect_sorted_rows(positional.list_violations(parsed_df)) == [
        ("record", "unreadable")
    ]
