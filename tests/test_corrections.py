"""Tests for correcting stored data, including recovery from interruptions. All claims and providers are synthetic."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import udf

from feedwright.plans.claims import corrections, feed, load, providers, upkeep
from feedwright.schemas import SchemaChanges
from feedwright.sinks import revisions
from feedwright.sinks.edits import update_from_lookup
from feedwright.sinks.migration import Migration
from feedwright.sinks.tables import (
    NULL_PARTITION,
    append,
    read_with_errors,
    suffixed_table_name,
)
from feedwright.sources import text
from feedwright.sources.tables import LANDING_SCHEMAS
from tests.awkward import FEBRUARY, JANUARY, NAN
from tests.support import (
    Stopped,
    fail_first_attempt,
    files_by_partition,
    in_order,
    collect_sorted_rows,
)

DAYS = [datetime.date(2024, 1, day) for day in (1, 2, 3)]
SHARED_LINES = "K1|1|||5|2024-01-01\nK1|1|||5|2024-01-01\nK2|2|||6|\nbad\n"
FILES = {
    "kept.txt": f"{SHARED_LINES}K3|3|||7|2024-01-03\n",
    "copy +%.txt": f"{SHARED_LINES}K4|4|||8|2024-01-02\n",
}


@pytest.fixture
def inbox(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)
    return str(tmp_path)


def test_load_scans_input_once_without_caching(
    spark, frame, workspace, table, inbox, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    with_file_names = text.with_file_names
    count_rows_udf = udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        text,
        "with_file_names",
        lambda df: with_file_names(df).filter(count_rows_udf("line")),
    )
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    monkeypatch.setattr("feedwright.operators.joins.size_in_bytes", lambda _: 2**62)
    provider_table = workspace.register(
        "providers", frame(LANDING_SCHEMAS["providers"], [])
    )
    assert load.load_claim_files(
        spark, inbox, table, provider_table=provider_table
    ) == load.LoadSummary(10, 8, 2, table)
    assert rows_read.value == 10


def test_load_counts_are_correct_after_task_retries(spark, table, inbox, monkeypatch):
    with_file_names = text.with_file_names
    monkeypatch.setattr(
        text, "with_file_names", lambda df: fail_first_attempt(with_file_names(df))
    )
    assert collect_sorted_rows(
        load.verify_load(spark, load.load_claim_files(spark, inbox, table))
    ) == [(10, 8, 2, 8, 2, table)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_withdrawal_affects_only_rows_and_partitions_of_given_files(
    request, spark, table, inbox, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
        request.getfixturevalue("monkeypatch").setattr(
            "feedwright.sinks.edits.MAX_PUSHED_KEYS", 1
        )
    load.load_claim_files(spark, inbox, table, replayable=True)
    expected = collect_sorted_rows(
        read_with_errors(spark, table).filter("file_name = 'kept.txt'")
    )
    files_before = files_by_partition(spark, table)
    report_df = corrections.withdraw_and_compare(
        spark, table, ["copy +%.txt", "copy +%.txt", "KEPT.txt", "kept"]
    )
    assert collect_sorted_rows(report_df) == in_order(
        [
            ("valid", DAYS[0], 4, 2, 1, 10.0),
            ("valid", DAYS[1], 1, 0, 0, 0.0),
            ("valid", DAYS[2], 1, 1, 1, 7.0),
            ("valid", None, 2, 1, 1, 6.0),
            ("errors", None, 2, 1, 1, 0.0),
        ]
    )
    assert collect_sorted_rows(read_with_errors(spark, table)) == expected
    files_after = files_by_partition(spark, table)
    assert [day for day in files_before if files_before[day] == files_after[day]] == [
        "2024-01-03"
    ]

    data_files = set(read_with_errors(spark, table).inputFiles())
    for file_names in ("copy +%.txt", []):
        assert corrections.withdraw_files(
            spark, table, file_names
        ) == corrections.WithdrawalSummary(0, 0)
    assert set(read_with_errors(spark, table).inputFiles()) == data_files


@pytest.mark.parametrize("stop", ["_errors SET LOCATION", "'2024-01-02'"])
def test_interrupted_withdrawal_preserves_other_rows_and_can_be_rerun(
    spark, table, inbox, stop_at, stop
):
    load.load_claim_files(spark, inbox, table, replayable=True)
    expected = collect_sorted_rows(
        read_with_errors(spark, table).filter("file_name = 'kept.txt'")
    )
    resume = stop_at("ALTER TABLE", stop)
    with pytest.raises(Stopped):
        corrections.withdraw_files(spark, table, ["copy +%.txt"])
    resume()
    assert (
        collect_sorted_rows(
            read_with_errors(spark, table).filter("file_name = 'kept.txt'")
        )
        == expected
    )
    corrections.withdraw_files(spark, table, ["copy +%.txt"])
    assert collect_sorted_rows(read_with_errors(spark, table)) == expected

    load.load_claim_files(spark, f"{inbox}/copy*", table, replayable=True)
    assert read_with_errors(spark, table).count() == 10


def test_withdrawal_and_replay_require_replayable_load(spark, table, inbox):
    load.load_claim_files(spark, inbox, table)
    with pytest.raises(ValueError, match="lacks the columns"):
        corrections.withdraw_files(spark, table, ["kept.txt"])
    with pytest.raises(ValueError, match="not loaded as replayable"):
        upkeep.replay_errors(spark, table)


def test_replay_is_idempotent_and_does_not_need_source_files(
    spark, frame, workspace, table, tmp_path
):
    lines = [
        "K1|1|||5|2024-01-01",
        " K2;2;111-111 1111;;$150;2024-01-02 ",
        "K3;3;1111111111;;-1;2024-01-03",
    ]
    (tmp_path / "a.txt").write_text("\n".join(lines))
    provider_table = workspace.register(
        "providers",
        frame(LANDING_SCHEMAS["providers"], [("1111111111", "A", "x", None)] * 2),
    )
    options = {"provider_table": provider_table, "repeats": providers.Repeats.CURRENT}
    load.load_claim_files(spark, str(tmp_path), table, replayable=True, **options)
    (tmp_path / "a.txt").unlink()
    field_count_error = "PARSE_FAIL:Expected 6 fields, got 1"
    columns = (
        "claim_id",
        "status",
        feed.ERROR_COLUMN,
        "amount_tier",
        "provider_name",
        "line",
        "first_errors",
    )
    for _ in range(2):
        upkeep.replay_errors(spark, table, **options)
        assert collect_sorted_rows(upkeep.read_with_status(spark, table), *columns) == [
            ("K1", "loaded", None, "low", None, None, None),
            ("K2", "recovered", None, "medium", "A", lines[1], field_count_error),
            (
                "K3",
                "errors",
                "NEGATIVE_AMOUNT",
                "low",
                "A",
                lines[2],
                field_count_error,
            ),
        ]


def test_refresh_rewrites_only_stale_partitions_and_recovers_from_interruption(
    spark, frame, workspace, table, stop_at
):
    schema = f"provider_npi STRING, provider_name STRING, provider_specialty STRING, {feed.SERVICE_DAY_COLUMN} DATE"
    current_rows = [
        ("same", "S", "s", DAYS[0]),
        (None, None, None, DAYS[0]),
        ("same", "S", "s", DAYS[1]),
    ]
    stale_rows = [
        ("new", None, None, DAYS[1]),
        ("new", None, None, DAYS[1]),
        ("fixed", "F", "f", None),
    ]
    load.append_claims(
        frame(schema, [*current_rows, *stale_rows, ("gone", "G", "g", DAYS[2])]), table
    )
    provider_rows = [
        ("same", "S", "s", None),
        ("new", "old", "n", JANUARY),
        ("new", "N", "n", FEBRUARY),
    ]
    provider_table = workspace.register(
        "providers",
        frame(
            LANDING_SCHEMAS["providers"], [*provider_rows, ("fixed", "F", None, None)]
        ),
    )
    files_before = files_by_partition(spark, table)

    resume = stop_at("SET LOCATION", NULL_PARTITION)
    with pytest.raises(Stopped):
        corrections.refresh_providers(spark, table, provider_table)
    resume()
    assert corrections.refresh_providers(spark, table, provider_table) == 1
    refreshed_rows = [("new", "N", "n", DAYS[1])] * 2 + [
        ("fixed", "F", None, None),
        ("gone", None, None, DAYS[2]),
    ]
    assert collect_sorted_rows(spark.table(table)) == in_order(
        [*current_rows, *refreshed_rows]
    )
    files_after = files_by_partition(spark, table)
    assert [day for day in files_before if files_before[day] == files_after[day]] == [
        "2024-01-01"
    ]
    assert (
        corrections.refresh_providers(spark, table, provider_table) == 0
        and files_by_partition(spark, table) == files_after
    )


def test_update_rejects_lookup_with_duplicate_join_keys(spark, frame, table):
    append(frame("k INT, v STRING", [(1, "old")]), table)
    with pytest.raises(ValueError, match="2 rows for 1"):
        update_from_lookup(frame("k INT, v STRING", [(1, "a"), (1, "b")]), table, "k")
    assert update_from_lookup(frame("k INT, v STRING", [(1, "new")]), table, "k") == 1
    assert collect_sorted_rows(spark.table(table)) == [(1, "new")]


OLD = "id BIGINT, code STRING, amount DOUBLE, note STRING, day DATE"
NEW = "id STRING NOT NULL, label STRING, amount DECIMAL(5,2), currency STRING, day DATE NOT NULL"
VALID_ROWS = [
    (-7, " a", 0.1, "x", DAYS[0]),
    (2, None, None, None, DAYS[1]),
    (3, "", -999.99, "x", DAYS[1]),
]
MIGRATED_ROWS = [
    ("-7", " a", Decimal("0.10"), None, DAYS[0]),
    ("2", None, None, None, DAYS[1]),
    ("3", "", Decimal("-999.99"), None, DAYS[1]),
]
REJECTED_ROWS = {
    (4, "b", 0.125, "x", DAYS[0]): "amount",
    (5, "b", 1000.0, "x", DAYS[0]): "amount",
    (6, "b", 0.1 + 0.2, "x", DAYS[2]): "amount",
    (None, "b", NAN, "x", None): "id,amount,day",
}


@pytest.mark.parametrize(
    "partition_by, stop",
    [
        ([], ("CREATE TABLE", "_migrating")),
        ([], ("RENAME TO", "_v1")),
        (["day"], ("_migrating RENAME TO",)),
    ],
)
def test_resumed_migration_converts_or_quarantines_each_row_exactly_once(
    spark, frame, table, stop_at, partition_by, stop
):
    append(frame(OLD, [*VALID_ROWS, *REJECTED_ROWS]), table, partition_by=partition_by)
    migration = Migration(spark, table, NEW, {"code": "label"})
    type_changes = {"id": ("bigint", "string"), "amount": ("double", "decimal(5,2)")}
    assert migration.changes() == SchemaChanges(["note"], ["currency"], type_changes)
    resume = stop_at(*stop)
    with pytest.raises(Stopped):
        migration.run()
    resume()

    quarantine_table = migration.run()
    data_files = spark.table(table).inputFiles()
    assert (
        migration.run() == quarantine_table
        and spark.table(table).inputFiles() == data_files
    )
    assert migration.changes().compatible and collect_sorted_rows(
        spark.table(table)
    ) == in_order(MIGRATED_ROWS)
    assert collect_sorted_rows(
        spark.table(quarantine_table).drop("faults")
    ) == in_order(
        [(*row, failed_columns) for row, failed_columns in REJECTED_ROWS.items()]
    )
    assert collect_sorted_rows(
        spark.table(suffixed_table_name(table, "v1"))
    ) == in_order([*VALID_ROWS, *REJECTED_ROWS])
    assert [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ] == partition_by


def test_successive_migrations_of_versioned_table_keep_separate_quarantine_tables(
    spark, frame, table
):
    revisions.create_or_replace(frame("n DOUBLE", [1.0, 300.0, 0.5]), table)
    quarantine_tables = [
        Migration(spark, table, schema).run() for schema in ("n INT", "n TINYINT")
    ]
    append(frame("n TINYINT", [2]), table)
    assert collect_sorted_rows(spark.table(table)) == [(1,), (2,)]
    assert [
        collect_sorted_rows(spark.table(name), "n", "faults")
        for name in quarantine_tables
    ] == [[(0.5, "n:unfit")], [(300, "n:unfit")]]


def test_invalid_migration_writes_nothing(spark, frame, table):
    append(frame("a INT, b ARRAY<INT>", [(1, [2])]), table)
    for schema, renames in (
        ("a INT", {"c": "d"}),
        ("a INT", {"b": "A"}),
        ("b INT", {}),
    ):
        with pytest.raises((ValueError, TypeError)):
            Migration(spark, table, schema, renames).run()
    assert (
        spark.sql(f"SHOW TABLES IN {table.partition('.')[0]}")
        .filter("NOT isTemporary")
        .count()
        == 1
    )
