"""Tests for syncing claims tables with an inbox directory. All claim files are synthetic."""

import pytest

from feedwright.plans.claims.inbox import ClaimInbox, SyncSummary
from feedwright.plans.claims.providers import Repeats
from feedwright.plans.claims.upkeep import replay_errors
from feedwright.sinks.tables import (
    create_empty_table,
    describe,
    register_written_partitions,
)
from feedwright.sources.deliveries import DeliveryLog
from tests.support import Stopped, files_by_partition, collect_sorted_rows

FIRST_DELIVERY = "A1|1|||5|2024-01-01\nA2|2|||6|2024-01-01\n"
SWAPPED_HEADER = "amount|patient_id|provider_npi|procedure_code|claim_id|service_date\n"


def test_sync_handles_duplicate_corrected_withdrawn_and_restored_files(
    spark, table, tmp_path
):
    inbox = ClaimInbox(spark, table)
    inbox_dir = str(tmp_path)
    special_name = "c [1]+%41.txt"
    for name, text in {
        "a": FIRST_DELIVERY,
        "b": FIRST_DELIVERY,
        special_name: f"{SWAPPED_HEADER}7|3|||C1|2024-01-02\n8|",
        "empty": "",
    }.items():
        (tmp_path / name).write_text(text)
    assert inbox.sync(inbox_dir) == SyncSummary(
        loaded_files=2, copies=1, valid_records=3, error_records=1
    )
    files_before = files_by_partition(spark, table)["2024-01-01"]

    (tmp_path / special_name).write_text(f"{SWAPPED_HEADER}8|4|||C2|2024-01-03\n")
    assert inbox.sync(inbox_dir) == SyncSummary(
        loaded_files=1, replaced_files=1, valid_records=1
    )
    assert collect_sorted_rows(spark.table(table), "claim_id", "amount") == [
        ("A1", 5.0),
        ("A2", 6.0),
        ("C2", 8.0),
    ]
    assert files_by_partition(spark, table)["2024-01-01"] == files_before

    inbox.withdraw(["a"])
    inbox.restore(["b", special_name])
    (tmp_path / special_name).unlink()
    assert inbox.sync(inbox_dir) == SyncSummary(loaded_files=1, valid_records=2)
    assert collect_sorted_rows(
        inbox.report(), "file_name", "status", "deliveries", "valid_rows", "error_rows"
    ) == [
        ("a", "withdrawn", 1, 0, 0),
        ("b", "loaded", 1, 2, 0),
        (special_name, "loaded", 2, 1, 0),
    ]
    with pytest.raises(ValueError, match="never delivered"):
        inbox.withdraw(["z"])


def test_sync_interrupted_between_writes_recovers_without_loss_or_duplicates(
    spark, table, tmp_path, stop_at
):
    inbox = ClaimInbox(spark, table)
    inbox_dir = str(tmp_path)
    (tmp_path / "a").write_text(f"{FIRST_DELIVERY}bad\n")
    (tmp_path / "b").write_text(f"bad\n{FIRST_DELIVERY}")
    resume = stop_at("CREATE TABLE", f"{table}_errors")
    with pytest.raises(Stopped):
        inbox.sync(inbox_dir)
    resume()

    assert inbox.sync(inbox_dir, files_per_batch=1) == SyncSummary(
        loaded_files=2, valid_records=4, error_records=2
    )
    assert inbox.sync(inbox_dir) == SyncSummary()
    assert (
        collect_sorted_rows(inbox.report(), "status", "valid_rows", "error_rows")
        == [("loaded", 2, 1)] * 2
    )


def test_synced_and_replayed_claims_are_enriched_with_current_provider(
    spark, workspace, table, tmp_path
):
    versions = "('1111111111', 'old', 'x', TIMESTAMP_NTZ '2023'), ('1111111111', 'new', 'x', TIMESTAMP_NTZ '2024')"
    lookup = workspace.register(
        "providers",
        spark.sql(f"VALUES {versions} AS t(npi, name, specialty, updated_at)"),
    )
    (tmp_path / "a").write_text(
        "A1|1|1111111111||5|2024-01-01\nA2;2;1111111111;;6;2024-01-01\n"
    )
    assert ClaimInbox(spark, table, lookup).sync(str(tmp_path)).error_records == 1
    replay_errors(spark, table, lookup, Repeats.CURRENT)
    assert collect_sorted_rows(spark.table(table), "claim_id", "provider_name") == [
        ("A1", "new"),
        ("A2", "new"),
    ]


def test_rotated_file_is_not_a_duplicate_of_the_replaced_delivery(
    spark, table, tmp_path
):
    delivery_log = DeliveryLog(spark, table)
    inbox_dir = str(tmp_path)
    (tmp_path / "today").write_text(FIRST_DELIVERY)
    batch = next(delivery_log.due(inbox_dir, 1))
    delivery_log.record(delivery_log.judge(batch, batch.read()))

    (tmp_path / "today").rename(tmp_path / "earlier")
    (tmp_path / "today").write_text("B1|1|||5|2024-01-02\n")
    batch = next(delivery_log.due(inbox_dir, 1))
    assert collect_sorted_rows(
        delivery_log.judge(batch, batch.read()), "file_name", "status"
    ) == [("earlier", "loaded")]


def test_recovers_unregistered_partitions_after_interrupted_append(spark, frame, table):
    df = frame("claim_id STRING, day INT", [("A1", 1), ("A2", None)])
    create_empty_table(df, table, ["day"])
    df.write.parquet(describe(spark, table)["location"], "append", "day")
    assert spark.table(table).isEmpty()
    register_written_partitions(spark, table, "day")
    assert collect_sorted_rows(spark.table(table)) == [("A1", 1), ("A2", None)]
