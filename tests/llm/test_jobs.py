import zlib
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedwright.llm import queries
from feedwright.llm.__main__ import main
from feedwright.llm.corpus import read_table
from feedwright.workspace import materialize, shared_folder
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, generate_prose
from tests.support import collect_sorted_rows, run_concurrently, selected_cases

PER_ROW_JOBS = set(queries.JOBS) - {
    queries.packed_sequences,
    queries.source_divergences,
    queries.shared_prefixes,
}
NULLABLE_COLUMNS = {"doc_id", "page_id", "refers_to", "component_id", "parent_conv_id"}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, empty_dir):
    data_dirs = {"odd": odd_dir, "empty": empty_dir}
    return run_concurrently(
        selected_cases(request, "job", "tables"),
        lambda job, name: job(spark, data_dirs[name]).toArrow(),
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_jobs_return_complete_results_for_edge_case_and_empty_tables(
    results, job, tables
):
    result = results[job, tables].result()
    assert not any(
        result[name].null_count for name in set(result.column_names) - NULLABLE_COLUMNS
    )
    if tables == "empty" or job in PER_ROW_JOBS:
        assert len(result) == (len(EDGE_CASE_ROWS) if tables == "odd" else 0)


def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, odd_dir, monkeypatch
):
    jobs = [
        (job,)
        for job in (
            queries.target_likeness,
            queries.near_duplicate_groups,
            queries.repeated_passages,
        )
    ]

    def run_jobs() -> list:
        futures = run_concurrently(
            jobs, lambda job: collect_sorted_rows(job(spark, odd_dir))
        )
        return [futures[job].result() for job in jobs]

    broadcast_results = run_jobs()
    monkeypatch.setattr("feedwright.llm.corpus.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("feedwright.operators.joins.size_in_bytes", lambda _: 2**62)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert run_jobs() == broadcast_results
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cli_runs_job_and_writes_output(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("feedwright.llm.__main__.build_session", lambda *_: spark)
    main(
        ["rule_verdicts", "--data-dir", odd_dir, "--output", str(tmp_path / "verdicts")]
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(EDGE_CASE_ROWS)


def test_each_stage_transforms_previous_stage_output(spark, frame, rng, sample_dir):
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    clean_text, duplicate_text, pii_prefix = (
        generate_prose(rng, 150) for _ in range(3)
    )
    # The email address is synthetic.
    texts = [
        clean_text,
        "too short",
        None,
        duplicate_text,
        f"{duplicate_text} again",
        f"{generate_prose(rng, 80)} {benchmark_text}",
        f"{pii_prefix} a@example.org",
    ]
    docs = frame("doc_id BIGINT, text STRING", list(enumerate(texts)))
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars", "'extra' AS key")
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == expected_dtypes
        doc_ids_by_stage.append([row[0] for row in collect_sorted_rows(docs, "doc_id")])
    assert doc_ids_by_stage == [[0, 3, 4, 5, 6], [0, 3, 5, 6], [0, 3, 6], [0, 3, 6]]
    assert collect_sorted_rows(docs.filter("doc_id = 6"), "text", "n_chars") == [
        (f"{pii_prefix} [EMAIL]", len(pii_prefix) + 8)
    ]
    assert collect_sorted_rows(
        corpus_pipeline.pack(spark, docs, sample_dir).select("doc_id").distinct()
    ) == [(0,), (3,), (6,)]


def test_pack_stage_outputs_token_ids_with_checksums(spark, corpus, rng, sample_dir):
    rows = [(1, generate_prose(rng, 3000)), (2, generate_prose(rng, 50)), (3, None)]
    chunks = (
        materialize(corpus_pipeline.pack(spark, corpus(rows), sample_dir))
        .orderBy("doc_id", "start")
        .collect()
    )
    assert len(chunks) > len(rows)
    assert all(
        (len(chunk.ids), zlib.crc32(chunk.ids)) == (4 * chunk.length, chunk.ids_crc32)
        for chunk in chunks
    )
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer())
    for doc_id, text in rows:
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_pipeline_retains_same_documents_as_brute_force(spark, sample_dir, sample_rows):
    passing_ids = {
        row[0]
        for row in collect_sorted_rows(
            queries.rule_verdicts(spark, sample_dir).filter("kept"), "doc_id"
        )
    }
    rows = [row for row in sample_rows if row[0] in passing_ids]
    rows = [
        row
        for row, group in zip(rows, brute_force.jaccard_groups(rows, 5, 80))
        if group[2] == row[0]
    ]
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = {
        doc_id
        for doc_id, _, n_hit, _ in brute_force.contamination(rows, items)
        if not n_hit
    }
    shared_dir = Path(urlsplit(shared_folder(spark)).path)
    existing_paths = set(shared_dir.glob("feedwright_*/*"))
    assert {
        row[0]
        for row in collect_sorted_rows(corpus_pipeline.run(spark, sample_dir), "doc_id")
    } == expected
    output_names = sorted(
        path.name for path in set(shared_dir.glob("feedwright_*/*")) - existing_paths
    )
    assert output_names == sorted(name for name, _ in corpus_pipeline.STAGES)
