import re

import pytest

from feedwright.llm import queries
from feedwright.llm.line_dedup import (
    deduplicate_batch,
    remove_common_lines,
    start_dedup_stream,
)
from feedwright.llm.line_runs import CommonLineRule, LineRunStore
from feedwright.streaming.runner import Progress
from feedwright.workspace import temporary_workspaces
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, generate_prose
from tests.support import in_order, get_physical_plan, collect_sorted_rows

NOTICE = "Éach of these words is part of a notice."


def test_common_lines_job_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, n_lines, len(dropped), brute_force.sha256(text))
        for doc_id, n_lines, dropped, text in brute_force.without_common_lines(
            sample_rows
        )
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(queries.common_lines(spark, sample_dir)) == in_order(
        expected
    )


@pytest.mark.parametrize("batches", [1, 10])
def test_dedup_keys_and_thresholds_are_independent_of_batch_count(corpus, batches):
    assert len(NOTICE) == 40
    variants = [
        NOTICE,
        f" \t{NOTICE}\r",
        NOTICE.upper(),
        f"{NOTICE}\n{NOTICE}",
        f"\x0b{NOTICE}\x0c\n",
    ]
    retained_texts = [
        NOTICE.lower(),
        f"\xa0{NOTICE}",
        *[NOTICE[:39]] * 6,
        *[f"{NOTICE} four\n{NOTICE} four"] * 4,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*variants, *retained_texts], 100),
        (104, NOTICE),
        (None, NOTICE),
    ]
    rows += [(None, "x" * 40)] * 5 + [(-5, f"first\n{NOTICE}\n" * 30_000)]
    expected = brute_force.without_common_lines(rows)
    assert {row[0] for row in expected if row[2]} == {100, 101, 102, 103, None, -5}
    assert collect_sorted_rows(
        remove_common_lines(corpus(rows), batches=batches)
    ) == in_order(expected)


def test_removes_high_frequency_line_with_broadcast_joins_disabled(
    corpus, rng, without_broadcasts
):
    rows = [
        (doc_id, f"{generate_prose(rng, 9)}\n{NOTICE * (doc_id % 3 == 0)}\nend")
        for doc_id in range(300)
    ]
    assert collect_sorted_rows(remove_common_lines(corpus(rows))) == in_order(
        brute_force.without_common_lines(rows)
    )


def test_incremental_dedup_persists_state_across_sessions(spark, corpus, tmp_path):
    def process_batch(batch_id: int, *doc_ids: int) -> list[int]:
        with temporary_workspaces():
            store = LineRunStore(
                spark,
                str(tmp_path),
                CommonLineRule(min_chars=3, min_documents=3),
                fanout=2,
            )
            deduplicated = deduplicate_batch(
                corpus((doc_id, f"menu\nonly {doc_id}") for doc_id in doc_ids),
                batch_id,
                store,
            )
            return [
                doc_id
                for doc_id, text in collect_sorted_rows(deduplicated, "doc_id", "text")
                if text == f"only {doc_id}"
            ]

    assert process_batch(0, 1, 2) == []
    assert process_batch(0, 1, 2) == []
    assert process_batch(1, 3) == [3]
    assert process_batch(2, 4, 5) == [4, 5]
    with pytest.raises(ValueError, match="before batch 3"):
        process_batch(4, 6)
    with pytest.raises(ValueError, match="was filled under"):
        LineRunStore(spark, str(tmp_path)).live_runs()


def test_stream_restart_between_state_and_table_writes_does_not_double_count(
    spark, frame, table, tmp_path, stop_at
):
    schema = "doc_id BIGINT, text STRING"
    input_dir = str(tmp_path / "inbox")
    progress = Progress(str(tmp_path / "state"))

    def run_stream(*rows: tuple) -> None:
        if rows:
            frame(schema, rows).write.mode("append").parquet(input_dir)
        start_dedup_stream(
            spark.readStream.schema(schema).parquet(input_dir),
            table,
            progress,
            CommonLineRule(3, 3),
        ).wait()

    resume = stop_at("ADD PARTITION")
    with pytest.raises(Exception, match="Stopped"):
        run_stream((1, "menu\none"), (2, "menu\ntwo"))
    resume()
    run_stream((3, "three\n MENU"), (4, None))
    expected = [(1, "menu\none", 0), (2, "menu\ntwo", 0), (3, "three", 1), (4, "", 1)]
    assert (
        collect_sorted_rows(spark.table(table), "doc_id", "text", "batch") == expected
    )


def test_store_compacts_full_levels_and_skips_known_common_lines(
    spark, frame, tmp_path
):
    store = LineRunStore(
        spark, str(tmp_path), CommonLineRule(min_documents=2), fanout=2
    )
    layouts = []
    for batch_id in range(7):
        store.add(
            batch_id,
            frame(
                "hash BINARY, doc_id BIGINT",
                [(b"menu", batch_id), (bytes([batch_id]), batch_id)],
            ),
        )
        layouts.append([run.last - run.first + 1 for run in store.live_runs()])
    assert layouts == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    assert collect_sorted_rows(store.common_lines()) == [(b"menu", 0)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / store.live_runs()[-1].name))
    ) == [(b"\6", 1, 6)]

    plan = get_physical_plan(
        store._news(
            frame("hash BINARY, doc_id BIGINT", [(b"menu", 9)]), store.live_runs()
        )
    )
    assert (
        len(re.findall("SortMergeJoin .*LeftAnti", plan)) == 3
        and plan.count("Exchange") == 1
    )
    assert get_physical_plan(store.common_lines()).count("Bucketed: true") == 3


def test_store_ignores_run_after_failed_write(spark, frame, tmp_path):
    store = LineRunStore(spark, str(tmp_path), CommonLineRule(min_documents=2))
    lines = frame("hash BINARY, doc_id BIGINT", [(b"menu", 1)])
    store.add(0, lines)
    with pytest.raises(Exception, match="lost"):
        store.add(
            1,
            lines.repartition(2).selectExpr(
                "hash", "IF(doc_id = 1, raise_error('lost'), doc_id) AS doc_id"
            ),
        )
    assert collect_sorted_rows(store.common_lines()) == []
    store.add(1, lines.selectExpr("hash", "2L AS doc_id"))
    assert collect_sorted_rows(store.common_lines()) == [(b"menu", 1)]
