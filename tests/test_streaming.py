"""Tests that streaming results match batch results across micro-batch boundaries, restarts and replays.

All claims and messages, including the malformed ones, are synthetic.
"""

import datetime
import json
import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from feedwright.operators.quality import quality_counts
from feedwright.plans.claims import feed, providers
from feedwright.plans.events import parsing
from feedwright.plans.messages import decoding
from feedwright.sinks.revisions import compact
from feedwright.sinks.tables import error_table_name, read_with_errors
from feedwright.sources.streams import as_topic_messages, stream_parquet
from feedwright.sources.tables import LANDING_SCHEMAS
from feedwright.sources.text import drop_header
from feedwright.streaming import claims, events, messages
from feedwright.streaming.runner import Progress, append_stream
from tests import awkward
from tests.awkward import FEBRUARY, HEADER, JANUARY, DST_GAP_TIMESTAMP
from tests.support import in_order, collect_sorted_rows, count_scanned_rows


@pytest.fixture
def table(workspace):
    return workspace.table("output")


@pytest.fixture
def replay(spark, table, tmp_path):
    """Stream two batches through a job, simulating a crash before the first is committed to the checkpoint."""

    def run(
        source: str, first_batch: list[tuple], second_batch: list[tuple], start_stream
    ) -> None:
        checkpoint_dir = tmp_path / "progress"
        for batch_index, rows in enumerate([first_batch, second_batch]):
            batch_dir = tmp_path / "inbox" / str(batch_index)
            batch_dir.mkdir(parents=True)
            awkward.write_tables(batch_dir, {source: rows})
            for commit_file in checkpoint_dir.glob("**/commits/*"):
                commit_file.unlink()
            stream_df = stream_parquet(
                spark, str(batch_dir.parent), LANDING_SCHEMAS[source]
            )
            start_stream(
                stream_df, table, progress=Progress(str(checkpoint_dir))
            ).wait()

    return run


def split_source_rows(source: str) -> tuple[list, list]:
    return awkward.TABLES[source][::2], awkward.TABLES[source][1::2]


def whole(frame, source: str):
    return frame(LANDING_SCHEMAS[source], awkward.TABLES[source])


def make_message(
    offset: int,
    key: str | None,
    value: dict | bytes | None,
    sent_at: datetime.datetime = JANUARY,
) -> tuple:
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return 0, offset, sent_at, None if key is None else key.encode(), payload


def test_claim_lines_are_written_exactly_once_to_valid_or_error_table(
    spark, frame, workspace, table, replay
):
    provider_table = workspace.register("providers", whole(frame, "providers"))

    def start_stream(lines_df, table, progress):
        return claims.ClaimStream(
            lines_df, "inbox", table, progress, provider_table=provider_table
        ).start()

    replay("claim_lines", *split_source_rows("claim_lines"), start_stream)
    expected_df = feed.with_derived_columns(
        feed.validate(drop_header(whole(frame, "claim_lines"), HEADER)), "inbox"
    )
    expected_df = expected_df.join(
        spark.table(provider_table),
        expected_df.provider_npi == spark.table(provider_table).npi,
        "left",
    )
    columns = [
        "line_id",
        *feed.LAYOUT.names,
        feed.ERROR_COLUMN,
        feed.SERVICE_DAY_COLUMN,
        "_source_file",
    ]
    stored_df = read_with_errors(spark, table)
    assert collect_sorted_rows(
        stored_df, *columns, "provider_name"
    ) == collect_sorted_rows(expected_df, *columns, "name")
    assert stored_df.filter(
        f"_ingested_at IS NULL OR (target = 'valid') != ({feed.ERROR_COLUMN} IS NULL)"
    ).isEmpty()


def test_files_load_exactly_once_when_interrupted_between_valid_and_error_writes(
    spark, table, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    claim_stream = claims.ClaimStream.from_folder(
        spark, str(input_dir), table, Progress(str(tmp_path / "progress"))
    )
    content = f"K1|1|||5|2024-01-01\n{HEADER}\nK1|1|||5|2024-01-01\nbad\n"
    (input_dir / "first file.txt").write_text(content)
    claim_stream.start().wait()

    (input_dir / "again.txt").write_text(content)
    old_mtime = datetime.datetime(2001, 1, 1).timestamp()
    os.utime(input_dir / "again.txt", (old_mtime, old_mtime))
    claim_stream.start_valid().wait()
    assert collect_sorted_rows(claim_stream.rows_per_file()) == [
        ("again.txt", 2, 0),
        ("first file.txt", 2, 1),
    ]
    for _ in range(2):
        claim_stream.start().wait()
        assert collect_sorted_rows(claim_stream.rows_per_file()) == [
            ("again.txt", 2, 1),
            ("first file.txt", 2, 1),
        ]


def test_quality_counts_do_not_double_count_on_replay(spark, frame, table, replay):
    replay(
        "claim_lines", *split_source_rows("claim_lines"), claims.start_quality_counts
    )
    validated_df = feed.validate(drop_header(whole(frame, "claim_lines"), HEADER))
    with_arrival_day_df = validated_df.selectExpr(
        "*", "date(arrived_at) AS arrival_day"
    )
    expected_df = quality_counts(
        with_arrival_day_df, feed.ERROR_COLUMN, ["sender_id", "arrival_day"]
    )
    assert collect_sorted_rows(
        spark.table(table), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_streaming_event_parsing_matches_batch(spark, frame, table, replay):
    replay("event_docs", *split_source_rows("event_docs"), events.start_parsing)
    assert collect_sorted_rows(spark.table(table)) == collect_sorted_rows(
        parsing.parse_events(whole(frame, "event_docs")).drop("doc")
    )


def test_field_registry_uses_received_time_for_first_and_last_seen(
    spark, table, replay
):
    first_batch = [(1, FEBRUARY, '{"id":1,"tags":null}'), (2, FEBRUARY, '{"id":"x"')]
    second_batch = [(3, JANUARY, '{"id":2,"more":[]}'), (4, JANUARY, '{"id":2.5}')]
    replay("event_docs", first_batch, second_batch, events.start_field_watch)
    assert collect_sorted_rows(spark.table(table)) == [
        ("id", "bigint", "same", 2, JANUARY, FEBRUARY),
        ("id", "double", "retyped", 1, JANUARY, JANUARY),
        ("more", "array", "new", 1, JANUARY, JANUARY),
    ]


def test_decoding_preserves_redeliveries_without_adding_duplicates(
    spark, frame, table, replay
):
    replay(
        "topic_messages", *split_source_rows("topic_messages"), messages.start_decoding
    )
    stored_df = spark.table(table)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        decoding.decode(whole(frame, "topic_messages")), *stored_df.columns
    )


def test_undecodable_messages_are_dead_lettered_with_raw_bytes(spark, table, replay):
    first_batch = [
        make_message(1, "k", {"user_id": 1}),
        make_message(2, "k", b"\xff\x00"),
        make_message(3, "k", None),
    ]
    second_batch = [make_message(4, None, b""), make_message(5, "k", b"[1]")]
    replay(
        "topic_messages", first_batch, second_batch, messages.start_with_dead_letters
    )
    assert collect_sorted_rows(
        spark.table(table), "msg_offset", "user_id", "is_deletion"
    ) == [(1, 1, False), (3, None, True)]
    assert collect_sorted_rows(spark.table(error_table_name(table))) == [
        (*first_batch[1], "not_text"),
        (*second_batch[0], "empty"),
        (*second_batch[1], "not_an_object"),
    ]


def test_redeliveries_are_deduplicated_after_restart(spark, frame, table, replay):
    replay(
        "topic_messages",
        *split_source_rows("topic_messages"),
        messages.start_deduplication,
    )
    columns = [
        *decoding.MESSAGE_ID_COLUMNS,
        "sent_at",
        "message_key",
        "user_id",
        "action",
        "amount",
    ]
    expected_df = decoding.decode(whole(frame, "topic_messages").distinct())
    assert collect_sorted_rows(spark.table(table), *columns) == collect_sorted_rows(
        expected_df, *columns
    )
    compact(spark, table)
    assert collect_sorted_rows(spark.table(table), *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def test_hourly_totals_include_late_messages_and_ignore_duplicates(
    spark, table, replay
):
    payment = make_message(1, "k", {"action": "pay", "amount": 1.5}, DST_GAP_TIMESTAMP)
    first_batch = [
        payment,
        payment,
        make_message(2, "k", None),
        make_message(5, "k", None, FEBRUARY),
    ]
    second_batch = [
        payment,
        make_message(3, "k", {"action": "pay", "amount": " 2 "}, DST_GAP_TIMESTAMP),
        make_message(4, None, b"junk"),
    ]
    replay("topic_messages", first_batch, second_batch, messages.start_hourly_totals)
    assert collect_sorted_rows(spark.table(table).drop("sent_day")) == in_order(
        [
            (DST_GAP_TIMESTAMP.replace(minute=0), "pay", 2, 3.5),
            (JANUARY.replace(minute=0, second=0), None, 2, 0.0),
            (FEBRUARY, None, 1, 0.0),
        ]
    )


def test_messages_logged_before_failure_are_counted_exactly_once(
    spark, table, tmp_path, monkeypatch
):
    awkward.write_tables(
        tmp_path,
        {
            "topic_messages": [
                make_message(1, "k", {"amount": 2}),
                make_message(2, "k", None),
            ]
        },
    )
    stream_df = stream_parquet(
        spark, f"{tmp_path}/*.parquet", LANDING_SCHEMAS["topic_messages"]
    )

    def run_stream():
        messages.start_hourly_totals(
            stream_df, table, Progress(f"{tmp_path}/progress")
        ).wait()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(messages, "replace_partitions", lambda *_: 1 / 0)
        run_stream()
    assert spark.table(f"{table}_log").count() == 2 and spark.table(table).isEmpty()
    run_stream()
    assert collect_sorted_rows(spark.table(table), "message_count", "total_amount") == [
        (2, 2.0)
    ]


@pytest.mark.parametrize("compact_after_files", [1, 100])
def test_stale_message_does_not_overwrite_value_or_restore_deleted_key(
    spark, table, replay, compact_after_files
):
    first_batch = [
        make_message(1, "kept", {"user_id": 1}, FEBRUARY),
        make_message(2, "gone", None, FEBRUARY),
        make_message(3, "back", None),
    ]
    first_batch += [
        make_message(4, "", {"user_id": 4}),
        make_message(5, "deleted", {"user_id": 5}),
    ]
    second_batch = [
        make_message(6, "kept", {"user_id": 6}),
        make_message(7, "gone", {"user_id": 7}),
        make_message(8, "back", {}),
    ]
    second_batch += [
        make_message(9, "", b"junk"),
        make_message(10, "deleted", None),
        make_message(11, None, {"user_id": 11}),
    ]
    replay(
        "topic_messages",
        first_batch,
        second_batch,
        partial(messages.start_latest_per_key, compact_after_files=compact_after_files),
    )
    current_df = messages.read_current_values(spark, table)
    assert collect_sorted_rows(current_df, "message_key", "user_id") == [
        ("", 4),
        ("back", None),
        ("kept", 1),
    ]


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Run a job on a new batch of messages and return the files added to and removed from its table."""

    def run(rows: list[tuple], start_stream) -> tuple[set, set]:
        files_before = (
            set(spark.table(table).inputFiles())
            if spark.catalog.tableExists(table)
            else set()
        )
        batch_dir = tmp_path / "inbox" / str(rows[0][1])
        batch_dir.mkdir(parents=True)
        awkward.write_tables(batch_dir, {"topic_messages": rows})
        stream_df = stream_parquet(
            spark, str(batch_dir.parent), LANDING_SCHEMAS["topic_messages"]
        )
        start_stream(stream_df, table, Progress(str(tmp_path / "progress"))).wait()
        files_after = set(spark.table(table).inputFiles())
        return files_after - files_before, files_before - files_after

    return run


def test_latest_per_key_writes_only_changed_keys(spark, deliver):
    deliver(
        [make_message(i, f"key{i}", {"user_id": i}) for i in range(5000)],
        messages.start_latest_per_key,
    )
    added_files, removed_files = deliver(
        [make_message(5000 + i, f"key{i % 500}", {}) for i in range(1000)],
        messages.start_latest_per_key,
    )
    assert not removed_files and spark.read.parquet(*added_files).count() == 500


def test_late_message_scans_one_hour_and_rewrites_one_day_partition(
    spark, table, deliver
):
    start_time = datetime.datetime(2024, 1, 1)
    for start_hour in range(0, 48, 8):
        hours = [
            start_time + datetime.timedelta(hours=start_hour + i % 8)
            for i in range(400)
        ]
        deliver(
            [
                make_message(1000 * start_hour + i, "k", {}, hour)
                for i, hour in enumerate(hours)
            ],
            messages.start_hourly_totals,
        )
    added_files, removed_files = deliver(
        [make_message(99_999, "k", {}, start_time)], messages.start_hourly_totals
    )
    assert len(added_files) == len(removed_files) == 1
    assert sorted(
        row[0] for row in collect_sorted_rows(spark.table(table), "message_count")
    ) == [50] * 47 + [51]
    first_hour_df = spark.table(f"{table}_log").filter(
        f"hour_number IN ({24 * (start_time.date() - datetime.date(1970, 1, 1)).days})"
    )
    assert count_scanned_rows(first_hour_df) == 401


def test_streaming_join_distributes_hot_provider_key_across_tasks(
    spark, frame, workspace, tmp_path
):
    lines_df = spark.range(8000, numPartitions=8).selectExpr(
        "concat('K', id, '|1|1111111111||5|2024-01-01') AS line"
    )
    lines_df.write.parquet(str(tmp_path / "inbox"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.sql(
        "SELECT '1111111111' AS npi, 'A' AS name, 'x' AS specialty"
    ).createTempView("lookup")
    stream_df = feed.validate(
        stream_parquet(session, str(tmp_path / "inbox"), "line STRING")
    )
    sample_df = feed.sample_claims(session.read.parquet(str(tmp_path / "inbox")))
    joined_df = providers.enrich(stream_df, "lookup", sample_df).selectExpr(
        "provider_name", "spark_partition_id() AS task"
    )
    append_stream(
        joined_df, workspace.table("joined"), Progress(str(tmp_path / "progress"))
    ).wait()
    rows_per_task = collect_sorted_rows(
        spark.table(workspace.table("joined"))
        .filter("provider_name = 'A'")
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(row[0] for row in rows_per_task) == 8000 and max(rows_per_task) <= (
        4000,
    )


def test_kafka_records_convert_to_topic_messages_in_utc(spark):
    kafka_df = spark.range(1).selectExpr(
        "X'6B' AS key",
        "X'7B7D' AS value",
        "3 AS partition",
        "9L AS offset",
        "TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp",
    )
    assert collect_sorted_rows(as_topic_messages(kafka_df)) == [
        (3, 9, DST_GAP_TIMESTAMP, b"k", b"{}")
    ]
