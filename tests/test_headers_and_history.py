"""Tests for as-of joins, header-based parsing and SCD Type 2 history. All claims and providers are synthetic."""

import datetime
import gzip
import random

import pytest

from feedwright.operators.asof import asof_join
from feedwright.operators.delimited import Field, Layout, parse_audited
from feedwright.operators.headers import assign_header_positions
from feedwright.operators.history import build_scd2_history
from feedwright.plans.claims import feed, load, provider_history, upkeep
from feedwright.sinks.tables import error_table_name
from feedwright.sources.tables import LANDING_SCHEMAS
from feedwright.sources.text import read_lines_and_header, read_numbered_lines
from tests.awkward import HEADER
from tests.support import (
    in_order,
    count_spark_jobs,
    get_physical_plan,
    collect_sorted_rows,
)

POINTS_LAYOUT = Layout(";", (Field("x", "int"), Field("label")))


@pytest.mark.parametrize("page_marks, broadcast", [(255, True), (5, True), (9, False)])
def test_asof_join_matches_python_reference(request, frame, page_marks, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["1", "01", None]
    times = [None, *range(60)]
    right_rows = [(rng.choice(keys), rng.choice(times), n) for n in range(110)] + [
        ("hot", 30, 0)
    ] * 12
    left_rows = [
        (rng.choice([*keys, "unmarked"]), rng.choice([-1, *times])) for _ in range(600)
    ]

    def lookup_as_of(key, time) -> tuple:
        key_matches = [
            (valid_from, n)
            for k, valid_from, n in right_rows
            if k == key and key and time is not None
        ]
        candidates = [
            (valid_from, n)
            for valid_from, n in key_matches
            if valid_from is None or valid_from <= time
        ]
        return max(
            candidates,
            key=lambda row: (row[0] is not None, row[0] or 0, row[1]),
            default=(None, None),
        )

    join_inputs = frame("k STRING, t INT", left_rows).repartition(3), frame(
        "k STRING, since INT, n INT", right_rows
    )
    joined_df = asof_join(*join_inputs, "k", ["t"], ["since"], page_marks)
    assert collect_sorted_rows(joined_df) == in_order(
        [(*row, *lookup_as_of(*row)) for row in left_rows]
    )


def test_header_applies_until_next_header_in_same_file(frame):
    files = {
        "a": [
            "1;before",
            " LABEL ;note;X",
            "first;;2",
            "short;3",
            "x;label;x",
            "x;label",
            "4;second",
        ],
        "b": ["5;unaffected", "label", "x;y"],
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    positions_df = assign_header_positions(
        frame("file_name STRING, line_no INT, line STRING", lines), POINTS_LAYOUT
    )
    parsed_df = parse_audited(positions_df, POINTS_LAYOUT, positions_column="positions")
    assert collect_sorted_rows(
        parsed_df,
        "file_name",
        "line_no",
        "header_line_no",
        "x",
        "label",
        "_parse_error",
    ) == [
        ("a", 1, None, 1, "before", None),
        ("a", 3, 2, 2, "first", None),
        ("a", 4, 2, None, None, "Expected 3 fields, got 2"),
        ("a", 5, 2, None, None, "invalid literal for int() with base 10: 'x'"),
        ("a", 7, 6, 4, "second", None),
        ("b", 1, None, 5, "unaffected", None),
        ("b", 2, None, None, None, "Expected 2 fields, got 1"),
        ("b", 3, None, None, None, "invalid literal for int() with base 10: 'x'"),
    ]


@pytest.mark.parametrize(
    "header_every, broadcast", [(10**9, True), (10**9, False), (10, False)]
)
def test_large_file_is_parsed_across_multiple_partitions(
    request, spark, header_every, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    line_expr = f"IF(id % {header_every} = 0, 'label;x', concat(sha2(string(id), 256), ';', id)) AS line"
    lines_df = spark.range(80_000, numPartitions=16).selectExpr(
        "'huge' AS file_name", "id AS line_no", line_expr
    )
    parsed_df = parse_audited(
        assign_header_positions(lines_df, POINTS_LAYOUT),
        POINTS_LAYOUT,
        positions_column="positions",
    )
    assert (
        "Window" not in get_physical_plan(parsed_df)
        and ("Exchange hashpartitioning" in get_physical_plan(parsed_df)) != broadcast
    )
    matches_df = parsed_df.selectExpr(
        "spark_partition_id() AS task", "INT(x = line_no) AS right"
    )
    partition_counts = [
        count for _, count in matches_df.groupBy("task").sum("right").collect()
    ]
    assert (
        sum(partition_counts) == lines_df.filter("line != 'label;x'").count()
        and max(partition_counts) <= 40_000
    )


def test_load_applies_headers_across_input_splits(spark, table, tmp_path, small_splits):
    rng, expected = random.Random(2), []
    for folder in ("one", "two"):
        names, lines, header_line_no = feed.LAYOUT.names, [], None
        for line_no in range(1, 501):
            if line_no % 170 == 0:
                names, header_line_no = rng.sample(names, len(names)), line_no
                lines.append("|".join(names))
            else:
                values = {
                    "claim_id": f"{folder}{line_no}",
                    "patient_id": line_no,
                    "amount": 2.0 * line_no,
                }
                lines.append("|".join(str(values.get(name, "")) for name in names))
                expected.append(
                    ("same name.txt", line_no, header_line_no, *values.values())
                )
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same name.txt").write_text("\r\n".join([*lines, "cut"]))

    summary = load.load_claim_files(spark, str(tmp_path), table, by_header=True)
    assert (summary.valid_records, summary.error_records) == (len(expected), 2)
    actual = collect_sorted_rows(
        spark.table(table),
        "file_name",
        "line_no",
        "header_line_no",
        "claim_id",
        "patient_id",
        "amount",
    )
    assert actual == in_order(expected)
    assert (
        collect_sorted_rows(
            spark.table(error_table_name(table)), "line_no", "header_line_no"
        )
        == [(501, 340)] * 2
    )


def test_replay_parses_lines_by_header_including_repaired_headers(
    spark, table, tmp_path
):
    reordered_header = (
        "claim_id|amount|procedure_code|provider_npi|patient_id|service_date"
    )
    files = {
        "one/a.txt": [reordered_header, "K1| $150 |q1234|111-111 1111|7|2024-01-01"],
        "two/a.txt": [
            "K2;7;;;150;",
            reordered_header.replace("|", ";"),
            "K3;150;;;7;",
            HEADER,
            "K4;7;;;150;",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines))
    assert (
        load.load_claim_files(
            spark, str(tmp_path), table, by_header=True, replayable=True
        ).valid_records
        == 0
    )
    for _ in range(2):
        upkeep.replay_errors(spark, table)
        assert collect_sorted_rows(
            spark.table(table),
            "claim_id",
            "patient_id",
            "amount",
            "procedure_code",
            "header_line_no",
        ) == [
            ("K1", 7, 150.0, "Q1234", 1),
            ("K2", 7, 150.0, None, None),
            ("K3", 7, 150.0, None, 2),
            ("K4", 7, 150.0, None, 4),
        ]
        assert collect_sorted_rows(spark.table(error_table_name(table)), "line") == [
            (files["two/a.txt"][1],)
        ]


def test_read_numbered_lines_returns_no_rows_for_empty_directory(spark, tmp_path):
    assert read_numbered_lines(spark, str(tmp_path)).isEmpty()


def test_leading_empty_files_trigger_no_extra_spark_jobs(spark, tmp_path):
    def find_header() -> None:
        assert read_lines_and_header(spark, str(tmp_path), "claim_id")[1] == HEADER

    (tmp_path / "z.txt").write_text(f"{HEADER}\n")
    baseline_job_count = count_spark_jobs(spark, find_header)
    for i in range(1000):
        (tmp_path / f"{i}.txt").touch()
    assert count_spark_jobs(spark, find_header) == baseline_job_count

    for i in range(20):
        (tmp_path / f"{i}.txt").write_text("\ufeff")
        (tmp_path / f"{i}.txt.gz").write_bytes(gzip.compress(b""))
    assert count_spark_jobs(spark, find_header) <= 2 * baseline_job_count


def test_scd2_history_matches_python_reference(frame):
    rng = random.Random(3)
    values = [None, "a", "a", "a", "B"]
    rows = [
        (
            rng.choice(["hot"] * 5 + ["x", "y", None]),
            rng.choice([None, *range(150)]),
            rng.choice(values),
        )
        for _ in range(500)
    ]
    expected = []
    for key in ("hot", "x", "y"):
        changes = []
        for time in [None, *range(150)]:
            if candidates := [value for k, t, value in rows if (k, t) == (key, time)]:
                value = min(filter(None, candidates), default=None)
                if not changes or changes[-1][0] != value:
                    changes.append((value, time))
        end_times = [time for _, time in changes[1:]] + [None]
        expected += [
            (key, version, *change, end_time)
            for version, (change, end_time) in enumerate(zip(changes, end_times), 1)
        ]
    assert collect_sorted_rows(
        build_scd2_history(frame("k STRING, t INT, v STRING", rows), "k", "t", ["v"])
    ) == in_order(expected)


def test_claims_get_provider_version_as_of_service_date_or_null(spark, frame, table):
    first_update = datetime.datetime(2023, 5, 2)
    second_update = datetime.datetime(2023, 5, 4, 12)
    providers_df = frame(
        LANDING_SCHEMAS["providers"],
        [("1", "first", "x", first_update), ("1", "second", "x", second_update)],
    )
    for batch_df in (providers_df.limit(1), providers_df):
        provider_history.write_history(batch_df, table)
    claim_rows = [("1", datetime.date(2023, 5, day)) for day in (1, 2, 4, 5)] + [
        ("1", None),
        ("2", first_update.date()),
        (None, None),
    ]
    claims_df = frame(
        "n INT, provider_npi STRING, service_date DATE",
        [(n, *claim) for n, claim in enumerate(claim_rows)],
    )
    actual = collect_sorted_rows(
        provider_history.attribute_claims(claims_df, table), "n", "provider_name"
    )
    assert actual == list(
        enumerate([None, "first", "first", "second", None, None, None])
    )
