"""Tests for table loads, updates and compaction, including interrupted writes. All claims are synthetic."""

import datetime
import random
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit

from feedwright.operators.joins import MAX_BROADCAST_BYTES
from feedwright.plans.claims import feed, ledger, load, providers, upkeep
from feedwright.plans.staff import files
from feedwright.sinks import revisions
from feedwright.sinks.tables import (
    append,
    append_missing,
    error_table_name,
    read_with_errors,
    read_candidate_rows,
)
from feedwright.sources.tables import LANDING_SCHEMAS, read_landing
from feedwright.sources.text import read_lines_and_header
from tests.awkward import HEADER, JANUARY
from tests.support import (
    Stopped,
    fail_first_attempt,
    in_order,
    collect_sorted_rows,
    count_scanned_rows,
)

DAYS = [datetime.date(2024, 1, day) for day in (1, 2, 3, 4)]


def test_header_is_read_from_first_non_empty_file_by_name(spark, tmp_path):
    (tmp_path / "z").mkdir()
    (tmp_path / "z" / "0.txt").write_text("")
    (tmp_path / "z" / "a b.txt").write_text("claim_id,short\nx\n")
    (tmp_path / "a!.txt").write_text("claim_id,long\n" * 100)
    lines_df, header = read_lines_and_header(
        spark, [f"{tmp_path}/*.txt", f"{tmp_path}/z"], "claim_id"
    )
    assert header == "claim_id,short"
    assert {row[0] for row in collect_sorted_rows(lines_df)} == {"a b.txt", "a!.txt"}
    assert read_lines_and_header(spark, str(tmp_path), "claim_id")[1] == header
    assert read_lines_and_header(spark, f"{tmp_path}/z", "id")[1] is None


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_load_writes_valid_and_error_tables_and_counts_before_enrichment(
    spark, frame, workspace, table, tmp_path, table_format
):
    (tmp_path / "1.txt").write_text(
        f"{HEADER}\nK1|1|1111111111|99213|150|2024-01-01\nK2|2|||5|2024-02-30\n"
    )
    (tmp_path / "2.txt").write_text(
        f"K3|3|1111111111|bad|1|2024-01-01\n{HEADER}\nK4|x|||1|\n"
    )
    providers_df = frame(
        "npi STRING, name STRING, specialty STRING",
        [("1111111111", "A", "x"), ("1111111111", "B", "y")],
    )
    provider_table = workspace.register("providers", providers_df)
    summary = load.load_claim_files(
        spark, str(tmp_path), table, table_format, provider_table
    )

    assert summary == load.LoadSummary(4, 2, 2, table)
    stored_df = read_with_errors(spark, table)
    assert collect_sorted_rows(
        stored_df,
        "target",
        "claim_id",
        feed.SERVICE_DAY_COLUMN,
        "amount_tier",
        "provider_name",
    ) == in_order(
        [
            *(("valid", "K1", DAYS[0], "medium", name) for name in "AB"),
            ("valid", "K2", None, "low", None),
            *(("errors", "K3", DAYS[0], "low", name) for name in "AB"),
            ("errors", "_UNPARSEABLE", None, "low", None),
        ]
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            stored_df.select("_ingested_at", "_source_file").distinct()
        )
    ] == [str(tmp_path)]
    assert [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ] == [feed.SERVICE_DAY_COLUMN]
    assert not any(
        column.isPartition
        for column in spark.catalog.listColumns(error_table_name(table))
    )


def test_empty_and_valid_loads_append_without_creating_error_table(
    spark, table, tmp_path
):
    assert load.load_claim_files(spark, str(tmp_path), table) == load.LoadSummary(
        0, 0, 0, table
    )
    (tmp_path / "1.txt").write_text("K1|1|||150|2024-01-01\n")
    for _ in range(2):
        summary = load.load_claim_files(spark, str(tmp_path), table)
    assert collect_sorted_rows(load.verify_load(spark, summary)) == [
        (1, 1, 0, 2, 0, table)
    ]
    assert collect_sorted_rows(load.count_rows_per_source(spark, table)) == [
        (tmp_path.name, "valid", DAYS[0], 2)
    ]
    assert not spark.catalog.tableExists(error_table_name(table))


@pytest.fixture
def repeating_lookup(frame, workspace):
    rows = [("1111111111", "old", "x", None), ("1111111111", "new", "x", JANUARY)]
    return workspace.register("providers", frame(LANDING_SCHEMAS["providers"], rows))


def test_load_can_reject_or_deduplicate_duplicate_providers(
    spark, table, tmp_path, repeating_lookup
):
    (tmp_path / "1.txt").write_text("K1|1|1111111111||150|2024-01-01\n")
    with pytest.raises(ValueError, match="2 rows for the provider 1111111111"):
        load.load_claim_files(
            spark,
            str(tmp_path),
            table,
            "parquet",
            repeating_lookup,
            repeats=providers.Repeats.REFUSE,
        )
    assert not spark.catalog.tableExists(table)
    load.load_claim_files(
        spark,
        str(tmp_path),
        table,
        "parquet",
        repeating_lookup,
        repeats=providers.Repeats.CURRENT,
    )
    assert collect_sorted_rows(spark.table(table), "provider_name") == [("new",)]


def test_file_load_errors_are_replayed_exactly_once(
    spark, table, tmp_path, repeating_lookup, stop_at
):
    recoverable_line = "K2;2;1111111111;;5;2024-01-02"
    (tmp_path / "1.txt").write_text(
        f"K1|1|||150|2024-01-01\n{recoverable_line}\n{recoverable_line}\nhopeless\n"
    )
    options = {"provider_table": repeating_lookup, "repeats": providers.Repeats.CURRENT}
    load.load_claim_files(spark, str(tmp_path), table, replayable=True, **options)
    resume = stop_at("SET LOCATION")
    with pytest.raises(Stopped):
        upkeep.replay_errors(spark, table, **options)
    resume()
    upkeep.replay_errors(spark, table, **options)
    stored_rows = collect_sorted_rows(
        spark.table(table), "claim_id", "file_name", "provider_name"
    )
    assert stored_rows == [
        ("K1", "1.txt", None),
        ("K2", "1.txt", "new"),
        ("K2", "1.txt", "new"),
    ]
    assert collect_sorted_rows(
        spark.table(error_table_name(table)), "file_name", "line"
    ) == [("1.txt", "hopeless")]


def test_small_load_skips_stored_data_outside_its_key_range(spark, table):
    def make_messages(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id % 4 AS part", "id AS place", "DATE '2024-01-01' AS day"
        )

    for start in range(0, 50_000, 10_000):
        append_missing(
            make_messages(start, start + 10_000), table, ["part", "place"], "day"
        )
    assert (
        count_scanned_rows(
            read_candidate_rows(
                make_messages(49_990, 50_010), table, ["part", "place"], "day"
            )
        )
        <= 10_000
    )
    append_missing(
        make_messages(49_990, 50_010).union(make_messages(5, 6)),
        table,
        ["part", "place"],
        "day",
    )
    assert spark.table(table).count() == 50_010


def test_append_missing_adds_binary_keys_once(spark, frame, table):
    for keys in ([b"\xff"], [b"\xff", b""]):
        append_missing(frame("k BINARY", keys), table, ["k"])
    assert collect_sorted_rows(spark.table(table)) == [(b"",), (b"\xff",)]


def test_backfill_replaces_only_its_date_range_and_is_idempotent_after_failure(
    spark, frame, table, stop_at
):
    schema = f"amount DOUBLE, {feed.SERVICE_DAY_COLUMN} DATE"
    load.append_claims(
        frame(schema, [(1.0, DAYS[0]), (2.0, DAYS[1]), (3.0, DAYS[2]), (4.0, None)]),
        table,
    )
    claims_df = frame(
        schema,
        [
            (10.0, DAYS[0]),
            (20.0, DAYS[1]),
            (20.0, DAYS[1]),
            (40.0, DAYS[3]),
            (50.0, None),
        ],
    )

    resume = stop_at("SET LOCATION", str(DAYS[1]))
    with pytest.raises(Stopped):
        upkeep.backfill(claims_df, table, DAYS[1], DAYS[3])
    resume()
    assert (2.0, DAYS[1]) in collect_sorted_rows(spark.table(table))
    for _ in range(2):
        upkeep.backfill(claims_df, table, DAYS[1], DAYS[3])
        assert collect_sorted_rows(spark.table(table)) == in_order(
            [
                (1.0, DAYS[0]),
                (20.0, DAYS[1]),
                (20.0, DAYS[1]),
                (40.0, DAYS[3]),
                (4.0, None),
            ]
        )

    load.append_claims(frame(schema, [(7.0, DAYS[1]), (8.0, DAYS[2])]), table)
    after_append_df = spark.table(table).filter(load.service_days(DAYS[1], DAYS[2]))
    assert collect_sorted_rows(after_append_df) == [
        (7.0, DAYS[1]),
        (20.0, DAYS[1]),
        (20.0, DAYS[1]),
        (8.0, DAYS[2]),
    ]


def test_compaction_preserves_rows_on_failure_and_splits_large_partitions(
    spark, table, stop_at
):
    df = spark.range(6000, numPartitions=6).selectExpr(
        "IF(id % 100 = 0, 'same', sha2(string(id), 256)) AS text",
        "map('k', 1) AS nested",
        "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE 7 END AS part",
    )
    df.write.partitionBy("part").saveAsTable(table)
    expected = collect_sorted_rows(spark.table(table))
    old_files = spark.table(table).inputFiles()

    resume = stop_at("SET LOCATION", "'7'")
    with pytest.raises(Stopped):
        revisions.compact(spark, table, target_file_bytes=150_000)
    resume()
    assert collect_sorted_rows(spark.table(table)) == expected

    revisions.compact(spark, table, target_file_bytes=150_000)
    assert collect_sorted_rows(spark.table(table)) == expected
    assert collect_sorted_rows(
        revisions.count_files(spark.table(table), "part"), "part", "files"
    ) == [(-1, 1), (7, 3), (None, 1)]
    superseded_files = set(revisions.list_superseded_files(spark, table))
    assert superseded_files >= set(old_files) and superseded_files.isdisjoint(
        spark.table(table).inputFiles()
    )


def test_compaction_skips_already_compact_and_out_of_scope_partitions(spark, table):
    df = spark.range(6, numPartitions=3).selectExpr("id", "IF(id = 0, 0, 1) AS part")
    df.write.partitionBy("part").saveAsTable(table)
    files_before = set(spark.table(table).inputFiles())
    assert collect_sorted_rows(
        revisions.compact(spark, table, "part = 0"), "part", "files"
    ) == [(0, 1)]
    assert (
        set(spark.table(table).inputFiles()) == files_before
        and revisions.list_superseded_files(spark, table) == []
    )


@pytest.mark.parametrize("limit", [0, MAX_BROADCAST_BYTES])
def test_upsert_keeps_latest_row_and_rewrites_only_affected_partitions(
    spark, frame, table, limit
):
    schema = "k STRING, version INT, v STRING, part INT"
    existing_rows = [
        ("a", 2, "old", 0),
        (None, 1, "old", 0),
        ("b", 1, "old", 0),
        ("c", 1, "old", 1),
    ]
    append(frame(schema, existing_rows), table, partition_by=["part"])
    unaffected_file = (
        spark.table(table).filter("part = 1").select("_metadata.file_path").first()
    )
    changes_df = frame(
        schema,
        [
            ("a", 1, "late", 0),
            (None, 1, None, 0),
            ("d", 1, "first", 2),
            ("d", 2, "second", 2),
        ],
    )
    for _ in range(2):
        revisions.upsert(
            changes_df, table, ["k"], ["version"], max_broadcast_bytes=limit
        )
        assert collect_sorted_rows(spark.table(table), "k", "v") == in_order(
            [("a", "old"), (None, None), ("b", "old"), ("c", "old"), ("d", "second")]
        )
    assert (
        spark.table(table).filter("part = 1").select("_metadata.file_path").first()
        == unaffected_file
    )


@pytest.mark.parametrize("limit", [0, MAX_BROADCAST_BYTES])
def test_upsert_orders_by_source_only_column(spark, frame, table, limit):
    append(
        frame(
            "k INT, v STRING, outcome STRING",
            [(1, "old", None), (2, "old", "inserted")],
        ),
        table,
    )
    changes_df = frame(
        "k INT, v STRING, turn INT", [(1, "last", 2), (1, "first", 1), (3, "new", 1)]
    )
    revisions.upsert(changes_df, table, ["k"], ["turn"], "outcome", limit)
    assert collect_sorted_rows(spark.table(table)) == [
        (1, "last", "updated"),
        (2, "old", "kept"),
        (3, "new", "inserted"),
    ]
    with pytest.raises(ValueError, match="lack the columns"):
        revisions.upsert(changes_df.drop("v"), table, ["k"], ["turn"], "outcome", limit)


@pytest.mark.parametrize("seed", range(2))
def test_random_writes_match_reference_model_with_superseded_files_deleted(
    spark, frame, table, seed
):
    rng, model = random.Random(seed), {}
    days = [None, *DAYS[:2]]

    def make_df(values: dict[int, int]):
        return frame(
            "k INT, v INT, day DATE",
            [(key, value, days[key % 3]) for key, value in values.items()],
        )

    append(make_df({}), table, partition_by=["day"])
    operations = ["append", "append_missing", "upsert", "replace", "compact"] * 2
    for step_index, operation in enumerate(rng.sample(operations, len(operations))):
        changes = dict.fromkeys(rng.sample(range(15), 4), step_index)
        if operation == "append":
            append(
                make_df({k: v for k, v in changes.items() if k not in model}),
                table,
                partition_by=["day"],
            )
            model = changes | model
        elif operation == "append_missing":
            append_missing(make_df(changes), table, ["k"], "day")
            model = changes | model
        elif operation == "upsert":
            revisions.upsert(make_df(changes), table, ["k"])
            model = model | changes
        elif operation == "replace":
            revisions.replace_partitions(
                make_df(changes), table, f"day IS NULL OR day = '{days[1]}'"
            )
            model = {k: v for k, v in model.items() if k % 3 == 2} | {
                k: v for k, v in changes.items() if k % 3 != 2
            }
        else:
            revisions.compact(spark, table)
        for file_uri in revisions.list_superseded_files(spark, table):
            Path(urlsplit(file_uri).path).unlink()
        assert collect_sorted_rows(spark.table(table)) == collect_sorted_rows(
            make_df(model)
        ), (step_index, operation)


def test_revisions_reject_schema_mismatch_and_unsupported_tables(
    spark, frame, workspace, table
):
    append(frame("n INT", [1]), table)
    with pytest.raises(ValueError, match="do not fit"):
        revisions.replace_rows(frame("n STRING", ["x"]), table)
    with pytest.raises(ValueError, match="not partitioned"):
        revisions.compact(spark, table)
    append(frame("n INT", [1]), workspace.table("text"), "json")
    with pytest.raises(ValueError, match="Parquet or ORC"):
        revisions.replace_rows(frame("n INT", [2]), workspace.table("text"))
    assert collect_sorted_rows(spark.table(table)) == [(1,)]


def test_append_missing_adds_each_key_once(spark, frame, table):
    for ids in ([1, 2], [2, 3], [1, 2, 3]):
        df = frame("id INT, day DATE", [(i, DAYS[0] if i > 2 else None) for i in ids])
        append_missing(df, table, ["id"], "day")
    assert collect_sorted_rows(spark.table(table), "id") == [(1,), (2,), (3,)]


def test_append_missing_detects_files_from_write_interrupted_before_catalog_update(
    spark, frame, workspace, table
):
    df = frame(
        "id INT, day DATE", [(1, DAYS[0]), (2, DAYS[1]), (3, DAYS[1]), (4, None)]
    )
    append(df.filter("id = 1"), table, partition_by=["day"])
    df.filter("id IN (2, 4)").write.mode("append").partitionBy("day").parquet(
        workspace.path("tables", "target")
    )
    assert spark.table(table).count() == 1
    append_missing(df, table, ["id"], "day")
    assert collect_sorted_rows(spark.table(table)) == collect_sorted_rows(df)


def test_merge_claims_preserves_ledger_on_failure_and_is_idempotent(
    spark, datasets, table, stop_at
):
    lines_df, ledger_df = (
        read_landing(spark, datasets["awkward"], name)
        for name in ("claim_lines", "claim_ledger")
    )
    append(ledger_df, table)
    resume = stop_at("SET LOCATION")
    with pytest.raises(Stopped):
        ledger.merge_claims(lines_df, table)
    resume()
    assert collect_sorted_rows(spark.table(table)) == collect_sorted_rows(ledger_df)

    ledger.merge_claims(lines_df, table)
    merged_rows = collect_sorted_rows(spark.table(table))
    ledger.merge_claims(lines_df, table)
    assert (
        collect_sorted_rows(spark.table(table))
        == merged_rows
        != collect_sorted_rows(ledger_df)
    )
    rejected_df = feed.validate(feed.data_lines(lines_df)).filter(
        f"{feed.ERROR_COLUMN} IS NOT NULL OR claim_id = ''"
    )
    assert collect_sorted_rows(
        spark.table(error_table_name(table)), "line_id"
    ) == collect_sorted_rows(rejected_df, "line_id")


def test_quarantine_replay_leaves_each_line_in_exactly_one_table(
    spark, datasets, workspace, table, stop_at
):
    lines_df = read_landing(spark, datasets["awkward"], "claim_lines")
    quarantine_table = workspace.table("quarantine")
    upkeep.load_with_quarantine(lines_df, table, quarantine_table)
    resume = stop_at("SET LOCATION")
    with pytest.raises(Stopped):
        upkeep.replay_quarantine(spark, table, quarantine_table)
    resume()

    for expected_recovered in (2, 0):
        assert (
            upkeep.replay_quarantine(spark, table, quarantine_table)
            .filter("recovered")
            .count()
            == expected_recovered
        )
        combined_df = (
            spark.table(table)
            .select("line_id")
            .union(spark.table(quarantine_table).select("line_id"))
        )
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            feed.data_lines(lines_df), "line_id"
        )
    assert set(
        collect_sorted_rows(spark.table(quarantine_table), "line_id", "line")
    ) <= set(collect_sorted_rows(lines_df, "line_id", "line"))


def test_task_retries_write_each_line_exactly_once(spark, datasets, workspace, table):
    lines_df = read_landing(spark, datasets["awkward"], "claim_lines")
    flaky_df = fail_first_attempt(lines_df.repartition(3))
    upkeep.load_with_quarantine(flaky_df, table, workspace.table("held"))
    stored_df = (
        spark.table(table)
        .select("line_id")
        .union(spark.table(workspace.table("held")).select("line_id"))
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        feed.data_lines(lines_df), "line_id"
    )


def test_quarantine_replay_does_not_revert_backfill(spark, frame, workspace, table):
    lines = [
        (1, "f", 1, 1, JANUARY, "K1|1|||1|2024-01-01"),
        (2, "f", 2, 1, JANUARY, "K2;1;;;2;2024-01-02"),
    ]
    upkeep.load_with_quarantine(
        frame(LANDING_SCHEMAS["claim_lines"], lines),
        table,
        workspace.table("quarantine"),
    )
    upkeep.backfill(
        spark.table(table).withColumn("amount", lit(10.0)), table, DAYS[0], DAYS[0]
    )
    upkeep.replay_quarantine(spark, table, workspace.table("quarantine"))
    assert collect_sorted_rows(spark.table(table), "claim_id", "amount") == [
        ("K1", 10.0),
        ("K2", 2.0),
    ]


def test_all_lines_of_rejected_file_are_quarantined(spark, datasets, workspace, table):
    lines_df = read_landing(spark, datasets["awkward"], "payroll_lines")
    files.load_clean_files(lines_df, table, workspace.table("held"))
    assert collect_sorted_rows(
        spark.table(workspace.table("held"))
    ) == collect_sorted_rows(lines_df.filter("file_name = 'mixed.csv'"))
    assert ("clean.csv", "bob", 7, -1500.0) in collect_sorted_rows(
        spark.table(table), "file_name", *files.PAYROLL_LAYOUT.names
    )
