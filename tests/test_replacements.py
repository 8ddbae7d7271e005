"""Tests for replacing rows by key and the corrections that rely on it. All claims and documents are synthetic."""

import datetime

import pytest

from feedwright.plans.claims import ledger
from feedwright.plans.claims.corrections import retract_files
from feedwright.plans.events.related import (
    erase_events,
    load_related_tables,
    rebuild_events,
    reload_events,
)
from feedwright.sinks.edits import replace_matching
from feedwright.sinks.tables import append, error_table_name
from feedwright.sources.tables import LANDING_SCHEMAS
from tests.awkward import JANUARY
from tests.support import Stopped, files_by_partition, in_order, collect_sorted_rows

DOCS = "doc_id BIGINT, doc STRING"
TAGGED = "id BIGINT, tags ARRAY<STRING>"
ROWS = "k STRING, v DOUBLE, part INT"
NAN = float("nan")


@pytest.mark.parametrize("broadcast", [True, False])
def test_replaces_rows_by_key_without_rewriting_unchanged_partitions(
    request, spark, frame, table, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    unmatched_rows = [("other", 1.0, 1), (None, 1.0, 1), ("other", 2.0, 9)]
    old_rows = [
        ("twice", 1.0, 1),
        ("twice", 1.0, 1),
        ("moves", 2.0, 2),
        ("goes", 3.0, None),
        ("same", NAN, 3),
    ]
    new_rows = [
        ("twice", 1.0, 1),
        ("moves", 2.0, 4),
        ("same", NAN, 3),
        ("comes", None, 1),
        ("comes", None, 1),
    ]
    append(frame(ROWS, old_rows + unmatched_rows), table, partition_by=["part"])
    keys_df = frame("k STRING", [None, *(row[0] for row in old_rows + new_rows)])
    files_before = files_by_partition(spark, table)

    assert replace_matching(
        keys_df, frame(ROWS, [*new_rows, ("unlisted", 0.0, 9), (None, 0.0, 9)]), table
    ) == (3, 3)
    files_after = files_by_partition(spark, table)
    assert collect_sorted_rows(spark.table(table)) == in_order(
        new_rows + unmatched_rows
    )
    assert {
        part for part in files_before if files_before[part] == files_after.get(part)
    } == {"3", "9"}
    assert (
        replace_matching(keys_df, frame(ROWS, new_rows), table) == (0, 0)
        and files_by_partition(spark, table) == files_after
    )


def test_rerun_completes_replacement_interrupted_between_partitions(
    spark, frame, table, stop_at
):
    append(frame(ROWS, [("a", 1.0, 1), ("b", 1.0, 1)]), table, partition_by=["part"])
    updates_df = frame(ROWS, [("a", 1.0, 2)])
    resume = stop_at("SET LOCATION")
    with pytest.raises(Stopped):
        replace_matching(updates_df.select("k"), updates_df, table)
    resume()
    replace_matching(updates_df.select("k"), updates_df, table)
    assert collect_sorted_rows(spark.table(table)) == [("a", 1.0, 2), ("b", 1.0, 1)]


def test_detects_microsecond_changes_and_rejects_type_mismatches(frame, table):
    schema = "k INT, at TIMESTAMP_NTZ, m MAP<STRING, INT>"
    updated_at = JANUARY + datetime.timedelta(microseconds=1)
    append(frame(schema, [(1, JANUARY, [("a", 1)])]), table)
    updates_df = frame(schema, [(1, updated_at, [("a", 1)])])
    assert replace_matching(updates_df.select("k"), updates_df, table) == (1, 1)
    with pytest.raises(ValueError, match="given types"):
        replace_matching(
            updates_df.select("k"),
            updates_df.selectExpr("k", "string(at) AS at", "m"),
            table,
        )


def test_retracted_claims_revert_to_previous_version_or_are_deleted(
    spark, frame, table, stop_at
):
    lines_by_file = {
        "first": ["K1|1|||10|", " K2\t|1|||20|", "K3|bad|||30|"],
        "second": ["K2|1|||21|", "K5|1|||51|"],
        "wrong": [
            "K1|1|||12|",
            "K2|1|||22|",
            "K3|1|||32|",
            "K4|1|||42|",
            "K5|1|||52|",
            "cut",
        ],
        "last": ["K5|1|||53|"],
    }
    file_line_pairs = [
        (name, line)
        for name, file_lines in lines_by_file.items()
        for line in file_lines
    ]
    lines_df = frame(
        LANDING_SCHEMAS["claim_lines"],
        [(i, f, i, 1, JANUARY, line) for i, (f, line) in enumerate(file_line_pairs)],
    )
    initial_ledger_df = frame(
        LANDING_SCHEMAS["claim_ledger"],
        [(k, 1, None, None, 1.0, None, JANUARY) for k in ("K1", "K3")],
    )
    ledger.create_ledger(initial_ledger_df, table)
    ledger.merge_claims(lines_df, table)

    resume = stop_at("target SET LOCATION")
    with pytest.raises(Stopped):
        retract_files(lines_df, initial_ledger_df, table, ["wrong", "never sent"])
    resume()
    assert retract_files(lines_df, initial_ledger_df, table, "second") == (4, 3)
    assert collect_sorted_rows(spark.table(table), "claim_id", "amount", "change") == [
        ("K1", 10.0, "updated"),
        ("K2", 20.0, "inserted"),
        ("K3", 1.0, "kept"),
        ("K5", 53.0, "inserted"),
    ]
    assert collect_sorted_rows(spark.table(error_table_name(table)), "file_name") == [
        ("first",)
    ]

    ledger.merge_claims(lines_df, table)
    assert collect_sorted_rows(spark.table(table), "claim_id", "amount") == [
        ("K1", 10.0),
        ("K2", 20.0),
        ("K3", 1.0),
        ("K5", 53.0),
    ]


def test_reload_replaces_corrected_events_in_all_related_tables(
    spark, frame, table, stop_at
):
    original_docs = [
        '{"id":1,"tags":["a","b","c"]}',
        "oops",
        '{"id":3,"tags":["x"]}',
        '{"id":4}',
        '{"id":5,"tags":["y"]}',
    ]
    load_related_tables(frame(DOCS, list(enumerate(original_docs, 1))), table, TAGGED)
    erase_events(frame("doc_id INT", [4]), table, TAGGED)
    corrected_docs = {
        1: '{"id":1,"tags":["a"]}',
        2: '{"id":2,"tags":["z"]}',
        3: "{",
        4: '{"id":4}',
        6: "{}",
        None: "{}",
    }
    docs_df = frame(DOCS, list(corrected_docs.items()))
    resume = stop_at("target SET LOCATION")
    with pytest.raises(Stopped):
        reload_events(docs_df, table, TAGGED)
    resume()

    assert reload_events(docs_df, table, TAGGED) == {
        f"{table}_tags": (0, 0),
        table: (1, 2),
        error_table_name(table): (1, 1),
    }
    rebuilt_rows = collect_sorted_rows(
        rebuild_events(spark, table, TAGGED), "doc_id", "event.tags"
    )
    assert rebuilt_rows == [(1, ["a"]), (2, ["z"]), (5, ["y"]), (6, [])]
    assert collect_sorted_rows(spark.table(error_table_name(table))) == [(3, "{")]
    with pytest.raises(ValueError, match="2 documents"):
        reload_events(docs_df.union(docs_df), table, TAGGED)


def test_reload_backfills_new_fields_without_rewriting_unchanged_tables(
    spark, frame, table
):
    docs_df = frame(DOCS, [(1, '{"id":1,"n":2,"tags":["a"],"rows":[[7]]}')])
    evolved_schema = f"n INT, {TAGGED}"
    evolved_schema += ", rows ARRAY<ARRAY<INT>>"
    load_related_tables(docs_df, table, TAGGED)
    tag_files = spark.table(f"{table}_tags").inputFiles()
    reload_events(docs_df, table, evolved_schema)
    assert spark.table(f"{table}_tags").inputFiles() == tag_files

    load_related_tables(frame(DOCS, [(2, '{"id":5,"n":6}')]), table, evolved_schema)
    assert collect_sorted_rows(
        rebuild_events(spark, table, evolved_schema), "event.*"
    ) == [(2, 1, ["a"], [[7]]), (6, 5, [], [])]
    with pytest.raises(ValueError, match="only gain columns"):
        reload_events(docs_df, table, TAGGED)
