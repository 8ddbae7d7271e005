import pyarrow.parquet as pq
import pytest

from feedwright.llm import queries
from feedwright.llm.corpus import broadcast_if_small
from feedwright.llm.decontamination import (
    _filter_postings,
    build_index,
    build_contamination_report,
    drop_contaminated,
    find_matches,
)
from feedwright.workspace import materialize
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS
from tests.support import in_order, get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
TEN_WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa"


def test_report_matches_brute_force(corpus, frame, sample_dir, sample_rows):
    edge_case_items = [
        (100, TEN_WORDS),
        (101, TEN_WORDS),
        (102, "One"),
        (103, "äpfel İ"),
        (104, "la " * 12),
        (105, None),
        (106, "?!"),
    ]
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    items += [*edge_case_items, (None, "und \U0001f600"), (102, "x y")]
    injected_rows = [
        (2000, f"{TEN_WORDS.upper()}_{TEN_WORDS.replace(' ', ',  ')}"),
        (2001, TEN_WORDS.removesuffix("kappa")),
        (2002, "kappa"),
    ]
    rows = [*sample_rows, *EDGE_CASE_ROWS, *injected_rows]
    expected = brute_force.contamination(rows, items)
    report = build_contamination_report(corpus(rows), frame(ITEMS_SCHEMA, items))
    assert collect_sorted_rows(
        report, "doc_id", "n_words", "n_hit", "item_ids"
    ) == in_order(expected)
    assert sum(row[2] > 0 for row in expected) > 10


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_proximity_match_allows_shifted_words_but_not_missing_words(
    corpus, frame, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        "feedwright.llm.corpus.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    texts = [
        TEN_WORDS,
        TEN_WORDS.replace("zeta", "x zeta"),
        TEN_WORDS.replace("zeta", "x x x zeta"),
        TEN_WORDS.replace("zeta", "x"),
    ]
    index = build_index(corpus(enumerate(texts)))
    matches = find_matches(index, frame(ITEMS_SCHEMA, [(1, TEN_WORDS)]), slop=2).join(
        index.documents, "doc"
    )
    assert collect_sorted_rows(matches, "doc_id", "distance") == [(0, 0), (1, 1)]


def test_benchmark_overlap_job_matches_brute_force(spark, sample_dir, sample_rows):
    items = collect_sorted_rows(spark.read.parquet(f"{sample_dir}/benchmark.parquet"))
    expected = [
        (
            *row,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            row[2] > 0,
        )
        for *row, item_ids in brute_force.contamination(sample_rows, items)
    ]
    assert collect_sorted_rows(
        queries.benchmark_overlap(spark, sample_dir).drop("n_near_items")
    ) == in_order(expected)


def test_large_benchmark_broadcasts_distinct_terms_but_not_phrases(spark):
    postings = materialize(spark.range(100).toDF("term"))
    terms = materialize(spark.range(2_000_000).selectExpr("id % 50 AS term"))
    filtered_postings = _filter_postings(postings, terms)
    assert (
        "BroadcastHashJoin" in get_physical_plan(filtered_postings)
        and filtered_postings.count() == 50
    )
    assert "Broadcast" not in get_physical_plan(
        postings.join(broadcast_if_small(terms), "term")
    )


def test_report_lists_all_items_sharing_a_template(corpus, frame):
    items = [(item_id, f"{TEN_WORDS} question{item_id}") for item_id in range(300)]
    rows = [
        (1, f"{TEN_WORDS} " * 40),
        (2, f"{TEN_WORDS} question7"),
        (3, "question7 alone"),
    ]
    report = build_contamination_report(corpus(rows), frame(ITEMS_SCHEMA, items))
    assert collect_sorted_rows(
        report, "doc_id", "n_words", "n_hit", "item_ids"
    ) == in_order(brute_force.contamination(rows, items))


def test_drop_contaminated_filters_rows_with_duplicate_ids_independently(corpus, frame):
    docs = corpus(
        [
            (1, TEN_WORDS),
            (1, "clean"),
            (None, f"so {TEN_WORDS}"),
            (None, None),
            (2, "clean"),
            (2, "clean"),
        ]
    )
    clean_docs = drop_contaminated(docs, frame(ITEMS_SCHEMA, [(1, TEN_WORDS)]))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == in_order(
        [(1, "clean"), (None, None), (2, "clean"), (2, "clean")]
    )
