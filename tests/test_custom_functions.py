"""Tests for user-defined Python functions as pipeline steps. The malformed records are synthetic."""

import random

import pandas as pd
import pyarrow as pa
import pytest

from feedwright.operators import custom
from feedwright.plans.claims.check_digit import passes_luhn
from feedwright.plans.sensors import cleaning, duckdb_sql
from feedwright.plans.staff import employees, queries, quoted
from feedwright.sources.tables import read_landing
from tests import awkward
from tests.support import assert_same_rows, in_order, collect_sorted_rows, run_sql


def test_upper_case_uses_full_unicode_mapping(frame):
    names = {
        "stra\xdfe ıς": "STRASSE IΣ",
        " 森 ": " 森 ",
        "  ": "  ",
        "": None,
        None: None,
    }
    assert (
        dict(
            collect_sorted_rows(employees.with_upper_name(frame("name STRING", names)))
        )
        == names
    )


def test_python_upper_case_matches_native_function(spark, datasets):
    native_df = read_landing(spark, datasets["sample"], "employees").selectExpr(
        "emp_id", "upper(nullif(name, ''))"
    )
    assert collect_sorted_rows(
        queries.upper_names(spark, datasets["sample"])
    ) == collect_sorted_rows(native_df)


@pytest.mark.parametrize(
    "npis",
    [
        [],
        [None],
        ["x"],
        ["1234567893", None, "1234567890", "123456789", "1234567893\n"],
    ],
)
def test_luhn_check_is_independent_of_batch_contents(npis):
    expected = [pd.NA if npi is None else npi == "1234567893" for npi in npis]
    assert passes_luhn(pd.Series(npis, dtype=object)).equals(
        pd.Series(expected, dtype="boolean")
    )


def test_map_batches_and_map_groups_support_pandas(frame):
    df = frame("k STRING, v DOUBLE", [("a", 1.0), ("a", 3.0), (None, 5.0)])
    doubled_df = custom.map_batches(
        df, lambda batch: batch[batch.v > 1][["v"]] * 2, "v DOUBLE", pandas=True
    )
    assert collect_sorted_rows(doubled_df) == [(6.0,), (10.0,)]
    centred_df = custom.map_groups(
        df,
        "k",
        lambda group: group.assign(v=group.v - group.v.mean()),
        df.schema,
        pandas=True,
    )
    assert collect_sorted_rows(centred_df) == in_order(
        [("a", -1.0), ("a", 1.0), (None, 0.0)]
    )


@pytest.mark.parametrize("in_batches", [False, True])
def test_map_groups_passes_entire_group_regardless_of_size(spark, in_batches):
    def count_rows(group):
        if in_batches:
            return iter([pa.record_batch({"n": [sum(map(len, group))]})])
        return pa.table({"n": [len(group)]})

    df = spark.range(200_001).selectExpr("id = 0 AS k")
    assert collect_sorted_rows(
        custom.map_groups(df, "k", count_rows, "n BIGINT", in_batches=in_batches)
    ) == [(1,), (200_000,)]


def test_spike_detection_matches_duckdb_for_skewed_sensors(spark, tmp_path):
    rng = random.Random(1)
    readings = awkward.TABLES["sensor_readings"] + [("dead", None, None)] * 5
    readings += [
        (sensor, None, rng.gauss(20, 1) ** 3) for sensor in ["hot"] * 400 + [None] * 51
    ]
    awkward.write_tables(tmp_path, {"sensor_readings": readings})
    flagged_df = cleaning.mark_spikes(
        read_landing(spark, str(tmp_path), "sensor_readings"), spread_above=3
    )
    assert_same_rows(flagged_df, run_sql(duckdb_sql.MARKED_SPIKES, str(tmp_path)))


def test_parser_failures_become_error_rows(frame):
    def parse_record(value):
        if value == "silent":
            raise KeyError
        if value == "wordy":
            raise RuntimeError("\ud800" + "x" * 500)
        return {
            "ok": (1, "a"),
            "huge": (2**40, "a"),
            "short": (1,),
            "half": (1, "\ud800"),
        }.get(value)

    df = frame(
        "v STRING", ["ok", "huge", "short", "silent", "wordy", "half", None]
    ).selectExpr("v", "v AS id")
    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            custom.map_records(df, "v", parse_record, "n INT, s STRING")
        )
    }
    assert result.pop("ok") == (1, "a", None)
    assert len(result) == 6
    assert all(
        n is None and s is None and 1 <= len(error) <= 200
        for n, s, error in result.values()
    )


@pytest.mark.parametrize(
    "line, fields",
    [
        ("", [""]),
        ('a"b, "c",', ['a"b', ' "c"', ""]),
        ('"a,""b""","",c', ['a,"b"', "", "c"]),
        ('"a"b,c', None),
        ('a,"b""', None),
    ],
)
def test_quoted_fields(line, fields):
    if fields is None:
        with pytest.raises(ValueError, match="quote"):
            quoted.split_quoted(line)
    else:
        assert quoted.split_quoted(line) == fields
