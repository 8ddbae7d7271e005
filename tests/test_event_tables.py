"""Tests for loading events into parent/child and per-type tables. All documents, valid or malformed, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, udf

from feedwright.operators.relations import split_relations
from feedwright.plans.events.related import load_related_tables, read_event_tables
from feedwright.plans.events.routing import EventTypeRouter
from feedwright.sinks.tables import error_table_name
from feedwright.sources.streams import stream_parquet
from feedwright.streaming.events import start_related_load
from feedwright.streaming.runner import Progress
from feedwright.workspace import materialize
from tests.support import Stopped, in_order, get_physical_plan, collect_sorted_rows

DOCS_SCHEMA = "doc_id BIGINT, doc STRING"


def test_nested_arrays_become_child_tables_with_ancestor_positions(spark):
    order_sql = "struct(struct('ann' AS name) AS user, array(struct('a' AS sku, array(array(7, 8)) AS grid), NULL) AS lines"
    nested_df = spark.sql(
        f"SELECT 1 AS k, {order_sql}, map('x', 2) AS scores) AS order"
    )
    relations = {
        relation.name: relation
        for relation in split_relations(nested_df, "order", ["k"])
    }
    assert {
        name: (relation.rows.columns, collect_sorted_rows(relation.rows))
        for name, relation in relations.items()
    } == {
        "": (["k", "user_name"], [(1, "ann")]),
        "lines": (["k", "position", "sku"], [(1, 0, "a"), (1, 1, None)]),
        "lines_grid": (["k", "lines_position", "position"], [(1, 0, 0)]),
        "lines_grid_value": (
            ["k", "lines_position", "lines_grid_position", "position", "value"],
            [(1, 0, 0, 0, 7), (1, 0, 0, 1, 8)],
        ),
        "scores": (["k", "position", "key", "value"], [(1, 0, "x", 2)]),
    }
    assert relations["lines_grid"].keys == ("k", "lines_position", "position")


def test_split_relations_prunes_nested_columns_and_rejects_name_collisions(spark):
    materialized_df = materialize(
        spark.sql(
            "SELECT 1 AS k, struct('x' AS name, array(1) AS a, array(2) AS b) AS s"
        )
    )
    assert "ReadSchema: struct<k:int,s:struct<a:array<int>>>" in get_physical_plan(
        split_relations(materialized_df, "s", ["k"])[1].rows
    )
    with pytest.raises(ValueError, match="a_b"):
        split_relations(
            spark.sql("SELECT 1 AS k, struct(1 AS a_b, struct(2 AS b) AS a) AS s"),
            "s",
            ["k"],
        )


def test_related_tables_match_python_reference_and_load_in_one_pass(
    spark, frame, table
):
    rng = random.Random(4)
    scalars = [None, 3, 20.0, 2**63, "3", "", '{"sku":"x"}', "[1]", True]

    def generate_array_or_scalar(elements: list):
        return (
            rng.choices(elements, k=rng.randrange(4))
            if rng.random() < 0.8
            else rng.choice(scalars)
        )

    def stringify(value) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    def get_field(value, name: str):
        return value.get(name) if isinstance(value, dict) else None

    def enumerate_array(value) -> enumerate:
        return enumerate(value if isinstance(value, list) else [])

    goods = [
        {"sku": sku, "qty": qty} for sku in ("a", 20.0, [1]) for qty in scalars
    ] + [{}, [{"qty": 3}], *scalars]
    docs = [
        {
            "payload": {"goods": generate_array_or_scalar(goods)},
            "tags": generate_array_or_scalar(scalars),
            "id": i,
        }
        for i in range(400)
    ]
    docs_df = frame(
        DOCS_SCHEMA,
        [*enumerate(map(json.dumps, docs)), (-1, None), (-2, '{"tags":["cut"]')],
    )
    rows_scanned = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda _: rows_scanned.add(1) is None, "boolean"
    ).asNondeterministic()
    child_tables = load_related_tables(docs_df.filter(count_row_udf("doc_id")), table)

    assert rows_scanned.value == 402
    assert collect_sorted_rows(spark.table(table), "doc_id", "id") == in_order(
        [(i, i) for i in range(400)]
    )
    assert collect_sorted_rows(spark.table(error_table_name(table))) == [
        (-1, None),
        (-2, '{"tags":["cut"]'),
    ]
    assert collect_sorted_rows(spark.table(child_tables["tags"])) == in_order(
        [
            (doc["id"], position, stringify(tag))
            for doc in docs
            for position, tag in enumerate_array(doc["tags"])
        ]
    )
    assert collect_sorted_rows(spark.table(child_tables["payload.goods"])) == in_order(
        [
            (
                doc["id"],
                position,
                stringify(get_field(item, "sku")),
                3 if get_field(item, "qty") == 3 else None,
            )
            for doc in docs
            for position, item in enumerate_array(doc["payload"]["goods"])
        ]
    )


def test_related_table_load_is_idempotent_after_interruption(
    spark, frame, table, stop_at
):
    doc = '{"tags":["a","a"],"payload":{"goods":[{},{},{}]}}'
    resume = stop_at("CREATE TABLE", f"{table} (")
    with pytest.raises(Stopped):
        load_related_tables(frame(DOCS_SCHEMA, [(1, doc), (2, "oops")]), table)
    resume()
    child_tables = load_related_tables(
        frame(DOCS_SCHEMA, [(1, doc), (2, "oops"), (3, doc)]), table
    )
    counts = collect_sorted_rows(
        read_event_tables(spark, table, child_tables).groupBy("target").count()
    )
    assert dict(counts) == {"events": 2, "tags": 4, "goods": 6, "errors": 1}


def test_stream_deduplicates_redelivered_documents_across_restarts(
    spark, frame, table, tmp_path
):
    doc = '{"tags":["a","b"]}'
    input_dir = str(tmp_path / "inbox")
    for batch_index, doc_ids in enumerate([(1, 1, 2), (2, 3)]):
        frame(DOCS_SCHEMA, [(doc_id, doc) for doc_id in doc_ids]).write.parquet(
            f"{input_dir}/{batch_index}"
        )
        stream_df = stream_parquet(spark, input_dir, DOCS_SCHEMA)
        start_related_load(
            stream_df, table, Progress(str(tmp_path / "state")), "tags ARRAY<STRING>"
        ).wait()
    assert (
        collect_sorted_rows(spark.table(table)) == [(1,), (2,), (3,)]
        and spark.table(f"{table}_tags").count() == 6
    )


def test_routes_each_event_type_to_table_with_own_inferred_schema(
    spark, frame, table, stop_at
):
    value_by_type = {
        "buy": 1,
        "Buy": "x",
        "buy ": [2.5],
        "errors": True,
        "": None,
        "é/`": {"a": 1},
    }
    docs = [
        json.dumps({"event": event_type, "v": value})
        for event_type, value in value_by_type.items()
    ]
    docs_df = frame(DOCS_SCHEMA, list(enumerate([*docs, docs[0], "{}", "[]", None])))
    router = EventTypeRouter(spark, table)
    resume = stop_at("_types SET LOCATION")
    with pytest.raises(Stopped):
        router.load(docs_df)
    resume()

    actual = {
        event_type: collect_sorted_rows(spark.table(name))
        for event_type, name in collect_sorted_rows(router.load(docs_df))
    }
    expected = {
        event_type: [(doc_id, event_type, value)]
        for doc_id, (event_type, value) in enumerate(value_by_type.items())
    }
    assert actual == expected | {"buy": [(0, "buy", 1), (6, "buy", 1)], None: [(7,)]}
    assert collect_sorted_rows(spark.table(error_table_name(table))) == [
        (8, "[]"),
        (9, None),
    ]
    assert collect_sorted_rows(
        router.profile().filter("path LIKE 'v%' AND event_type IN ('buy', 'buy ', '')")
    ) == in_order(
        [
            ("buy", "v", "bigint", 2, 2),
            ("buy ", "v", "array", 1, 1),
            ("buy ", "v[]", "double", 1, 1),
            ("", "v", "string", 1, 0),
        ]
    )
    with pytest.raises(ValueError, match="already holds"):
        router.load(docs_df)


def test_event_types_exceeding_width_or_depth_limits_are_fully_profiled(
    spark, frame, table
):
    wide_doc = json.dumps({"event": "wide"} | {f"m{i}": i for i in range(5001)})
    deep_doc = '{"event":"deep",' + '"a":{' * 40 + '"b":1' + "}" * 41
    router = EventTypeRouter(spark, table)
    router.load(frame(DOCS_SCHEMA, [(1, wide_doc), (2, deep_doc)]))
    totals_df = (
        router.profile().groupBy("event_type").agg(count("*"), F.sum("value_count"))
    )
    assert collect_sorted_rows(totals_df) == [("deep", 42, 42), ("wide", 5002, 5002)]
