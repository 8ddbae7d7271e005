"""Tests for CLI commands on synthetic files, and for workspace storage of intermediate results."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from feedwright import cli
from feedwright.workspace import (
    CHECKPOINT_SETTING,
    Workspace,
    cached,
    materialize,
    shared_folder,
    temporary_workspaces,
)
from tests import awkward
from tests.support import collect_sorted_rows


@pytest.fixture
def command(spark, capsys):
    def run_command(*argv) -> str:
        args = cli.build_parser().parse_args(list(map(str, argv)))
        with temporary_workspaces():
            args.handler(spark, args)
        return capsys.readouterr().out

    return run_command


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == len(cli.get_landing_jobs()) + len(cli.STREAMS)
    assert any(
        line.split()[:2] == ["run", "claims.top_providers"] and "ten busiest" in line
        for line in output_lines
    )


def test_run_command_writes_job_output(spark, command, datasets, tmp_path):
    command(
        "run",
        "profiles.flat_profiles",
        "--data-dir",
        datasets["awkward"],
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_loaded_table_supports_compaction_and_backfill(
    spark, command, datasets, workspace, tmp_path
):
    table = workspace.table("claims")
    (tmp_path / "claims.txt").write_text("K1|1|||5|2024-01-01\nbad\n")
    for _ in range(2):
        summary = json.loads(
            command("load-claims", "--input", tmp_path, "--table", table)
        )
    assert summary == {
        "total_records": 2,
        "valid_records": 1,
        "error_records": 1,
        "output_table": table,
    }

    command("compact", "--table", table)
    assert len(command("list-superseded", "--table", table).splitlines()) == 2
    date_range_args = ["--first", "2024-01-21", "--last", "2024-01-22"]
    command(
        "backfill",
        "--data-dir",
        datasets["awkward"],
        "--table",
        table,
        *date_range_args,
    )
    assert collect_sorted_rows(spark.table(table), "claim_id") == [
        ("A1",),
        ("A2",),
        ("K1",),
        ("K1",),
    ]


def test_table_loaded_by_header_supports_refresh_withdrawal_and_migration(
    spark, command, workspace, tmp_path
):
    def make_provider_args(name: str) -> list[str]:
        query = f"SELECT '1111111111' AS npi, '{name}' AS name, 'x' AS specialty, localtimestamp() AS updated_at"
        return ["--provider-table", workspace.register(name, spark.sql(query))]

    table_args = ["--table", workspace.table("claims")]
    for name in "ab":
        (tmp_path / name).write_text(
            f"extra|{awkward.HEADER}\n|{name}|1|1111111111||5|2024-01-01\nbad\n"
        )
    command(
        "load-claims",
        "--input",
        tmp_path,
        *table_args,
        *make_provider_args("old"),
        "--by-header",
    )
    assert (
        command("refresh-providers", *table_args, *make_provider_args("new")) == "2\n"
    )
    assert json.loads(command("withdraw-files", *table_args, "a")) == {
        "valid_records": 1,
        "error_records": 1,
    }
    migrate_args = [
        "migrate",
        *table_args,
        "--schema",
        "claim_id STRING, who STRING",
        "--rename",
        "provider_name",
        "who",
    ]
    assert not json.loads(command(*migrate_args, "--dry-run"))["compatible"]
    command(*migrate_args)
    assert collect_sorted_rows(spark.table(table_args[1])) == [("b", "new")]
    command(
        "build-provider-history",
        *make_provider_args("only"),
        "--table",
        workspace.table("history"),
    )
    assert collect_sorted_rows(
        spark.table(workspace.table("history")), "version", "name"
    ) == [(1, "only")]


def test_events_are_loaded_into_child_tables_and_routed_by_type(
    spark, command, workspace, tmp_path
):
    awkward.write_tables(
        tmp_path, {"event_docs": [(1, awkward.JANUARY, '{"kind":"a","list":[1,2]}')]}
    )
    options = ["--data-dir", tmp_path, "--table"]
    child_tables = json.loads(
        command(
            "load-related",
            *options,
            workspace.table("flat"),
            "--schema",
            "list ARRAY<INT>",
        )
    )
    assert collect_sorted_rows(spark.table(child_tables["list"])) == [
        (1, 0, 1),
        (1, 1, 2),
    ]
    route = json.loads(
        command("route-events", *options, workspace.table("typed"), "--member", "kind")
    )
    assert route["event_type"] == "a" and collect_sorted_rows(
        spark.table(route["table_name"])
    ) == [(1, "a", [1, 2])]


def test_compare_payroll_parsers_reports_differences(command, tmp_path):
    (tmp_path / "pay.csv").write_text('ann,1,2\n"bob",1,2\n')
    options = ["--input", tmp_path / "pay.csv", "--output", tmp_path / "differences"]
    counts = json.loads(command("compare-payroll-parsers", *options))
    assert (counts["compared"], counts["changed"], counts["is_safe"]) == (2, 1, False)


def test_stream_processes_available_files_and_terminates(
    spark, command, workspace, tmp_path
):
    (tmp_path / "inbox").mkdir()
    awkward.write_tables(
        tmp_path / "inbox", {"event_docs": awkward.TABLES["event_docs"]}
    )
    options = [
        "--input",
        tmp_path / "inbox",
        "--table",
        workspace.table("events"),
        "--progress",
        tmp_path / "state",
    ]
    command("stream", "events.parsing", *options)
    assert spark.table(workspace.table("events")).count() == len(
        awkward.TABLES["event_docs"]
    )
    with pytest.raises(SystemExit, match="does not read a topic"):
        command("stream", "events.parsing", *options, "--servers", "nowhere")


def test_roster_files_are_described_and_loaded_atomically(
    spark, command, workspace, tmp_path
):
    (tmp_path / "1.csv").write_text("ann,30,it\nbob,,hr\n")
    assert "|field_2|,        |int " in command("describe-files", "--input", tmp_path)
    command("load-roster", "--input", tmp_path, "--table", workspace.table("roster"))
    (tmp_path / "2.csv").write_text("cy,old,it\n")
    with pytest.raises(Exception, match="Malformed line in 2.csv"):
        command(
            "load-roster", "--input", tmp_path, "--table", workspace.table("roster")
        )
    assert collect_sorted_rows(spark.table(workspace.table("roster"))) == [
        ("ann", 30, "it"),
        ("bob", None, "hr"),
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    stub_session = SimpleNamespace(conf={CHECKPOINT_SETTING: "hdfs://nn/shared/"})
    assert Workspace(stub_session).root.startswith("hdfs://nn/shared/feedwright_")
    shared_dir = urlsplit(shared_folder(spark)).path
    assert all(
        urlsplit(file).path.startswith(shared_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_temporary_workspaces_clean_up_files_tables_and_views_on_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary_workspaces():
        temp_workspace = Workspace(spark)
        df = temp_workspace.store("rows", spark.range(3))
        df.write.saveAsTable(temp_workspace.table("rows"))
        view = temp_workspace.register("rows", df)
        root_dir = Path(urlsplit(temp_workspace.root).path)
        assert root_dir.exists()
        raise ZeroDivisionError
    assert not root_dir.exists() and root_dir.parent.exists()
    assert not spark.catalog.databaseExists(
        temp_workspace.name
    ) and not spark.catalog.tableExists(view)


def test_cleanup_preserves_workspaces_from_outer_scopes_and_other_threads(
    spark, workspace
):
    with temporary_workspaces():
        outer_df = materialize(spark.range(1))
        with temporary_workspaces(), ThreadPoolExecutor(1) as pool:
            stored_df = workspace.store("kept", materialize(spark.range(2)))
            other_thread_df = pool.submit(materialize, spark.range(3)).result()
        assert outer_df.count() == 1
    assert [df.count() for df in (stored_df, other_thread_df)] == [2, 3]


def test_cached_unpersists_on_failure(spark):
    df = spark.range(11)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
