"""Tests for rejoining and deleting from related tables. All documents, including the malformed one, are synthetic."""

import pytest

from feedwright.operators.relations import join_relations, split_relations
from feedwright.plans.events.related import (
    erase_events,
    load_related_tables,
    rebuild_events,
    find_duplicate_events,
)
from tests.support import Stopped, collect_sorted_rows

DOCS_SCHEMA = "doc_id BIGINT, doc STRING"
ORDER = "user STRUCT<name: STRING>, lines ARRAY<STRUCT<sku: STRING, grid: ARRAY<ARRAY<INT>>, notes: MAP<STRING, INT>>>"
TAGGED_SCHEMA = "id BIGINT, tags ARRAY<STRING>"


def test_split_and_join_round_trip_except_for_null_containers(frame):
    lines = [
        {"sku": f"s{i}", "grid": [[i, None, i], []], "notes": [("z", i), ("a", None)]}
        for i in range(12)
    ]
    full_order = {"user": {"name": "ann"}, "lines": lines}
    empty_order = {"user": {"name": None}, "lines": []}
    orders_df = frame(
        f"k INT, item STRUCT<{ORDER}>",
        [(1, full_order), (2, empty_order), (3, None), (4, full_order)],
    )
    tables = {
        ".".join(relation.path): relation.rows
        for relation in split_relations(orders_df, "item", ["k"])
    }
    tables |= {"": tables[""].filter("k < 4"), "lines": tables["lines"].repartition(3)}
    assert collect_sorted_rows(join_relations(tables, ORDER, ["k"], "item")) == [
        (1, full_order),
        (2, empty_order),
        (3, empty_order),
    ]


def test_interrupted_erasure_resumes_and_redelivery_does_not_restore_events(
    spark, frame, table, stop_at
):
    raw_docs = [
        '{"id":1,"tags":["a","b"]}',
        '{"tags":["a", "b"],"id":1}',
        '{"id":1,"tags":["b","a"]}',
        "{}",
        "{}",
        "oops",
    ]
    docs_df = frame(DOCS_SCHEMA, list(enumerate(raw_docs)))
    load_related_tables(docs_df, table, TAGGED_SCHEMA)
    duplicates_df = find_duplicate_events(spark, table, TAGGED_SCHEMA)
    assert collect_sorted_rows(duplicates_df) == [(1,)]

    resume = stop_at("_tags SET LOCATION")
    with pytest.raises(Stopped):
        erase_events(duplicates_df, table, TAGGED_SCHEMA)
    resume()
    deleted_counts = erase_events(
        frame("doc_id INT", [5, 5, None]), table, TAGGED_SCHEMA
    )
    assert deleted_counts == {table: 0, f"{table}_tags": 2, f"{table}_errors": 1}

    load_related_tables(docs_df, table, TAGGED_SCHEMA)
    rebuilt_rows = collect_sorted_rows(
        rebuild_events(spark, table, TAGGED_SCHEMA), "doc_id", "event.tags"
    )
    assert rebuilt_rows == [(0, ["a", "b"]), (2, ["b", "a"]), (3, []), (4, [])]
    assert (
        spark.table(f"{table}_tags").count() == 4
        and spark.table(f"{table}_errors").isEmpty()
    )
