"""Tests for parsing JSON with explicit and inferred schemas. The malformed documents are synthetic."""

import datetime
import json
import random

import pytest

from feedwright.functions.sql import literal
from feedwright.operators import drift, json_shape
from feedwright.operators.documents import decode_messages, extract_paths, parse_json
from feedwright.plans.events import parsing
from feedwright.plans.events.evolution import EvolvingTable
from feedwright.sources.json import infer_json, read_json
from tests.support import in_order, collect_sorted_rows

CORRUPT_DOCS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"id":1}]',
    '{"id":1',
    '{"id":1,}',
    '{"id":01}',
    "{id:1}",
]
CORRUPT_DOCS += [
    '{"id":1,"x":NaN}',
    '{"id":1,"event":"a\tb"}',
    '{"id":1,"event":"\\x"}',
    '{"id":1,"x":"\\u12"}',
]
CORRUPT_DOCS += [
    '{"id":-}',
    '\ufeff{"id":1}',
    '{"id":1,"x":[1}',
    '{"id":"x","user":{"name":}}',
    '{"tags":[1,],"id":1}',
]
DUPLICATE_KEY_DOCS = ['{"id":1,"id":2}', '{"id":"x","user":{"name":"a","name":"b"}}']
DOCS_SCHEMA = "doc_id BIGINT, received_at TIMESTAMP_NTZ, doc STRING"


def test_all_operators_reject_the_same_corrupt_documents(frame):
    docs_df = frame("doc STRING", CORRUPT_DOCS)
    assert set(collect_sorted_rows(parsing.parse_events(docs_df).drop("doc"))) == {
        (None,) * 5
    }
    assert set(collect_sorted_rows(parsing.extract_envelope(docs_df))) == {(None,) * 4}
    assert set(
        collect_sorted_rows(parsing.flatten_audited(docs_df), "event", "_error")
    ) == {("_PARSE_ERROR", "Not a well-formed JSON object")}
    assert json_shape.extract_top_level_fields(docs_df, "doc").isEmpty()
    assert json_shape.extract_leaf_values(docs_df, "doc").isEmpty()


def test_duplicate_keys_use_last_value_except_in_strict_mode_and_inference(frame):
    docs_df = frame("doc STRING", DUPLICATE_KEY_DOCS)
    assert collect_sorted_rows(parsing.parse_events(docs_df), "id", "user_name") == [
        (2, None),
        (None, "b"),
    ]
    assert (
        collect_sorted_rows(
            parse_json(docs_df, "doc", "id BIGINT", strict=True), "parsed"
        )
        == [(None,)] * 2
    )
    assert collect_sorted_rows(infer_json(docs_df, "doc").rows) == in_order(
        [(doc,) for doc in DUPLICATE_KEY_DOCS]
    )
    assert json_shape.extract_top_level_fields(docs_df, "doc").isEmpty()
    assert json_shape.extract_leaf_values(docs_df, "doc").isEmpty()


def test_parses_documents_with_very_long_string_values(frame):
    prefixes_df = frame(
        "start STRING", ['{"id":1,', '{"id":2,"user":"guest","list":[3,"4"],']
    )
    blob = literal('xxxxx\\"y')
    docs_df = prefixes_df.selectExpr(
        f"""concat(start, '"blob":"', repeat({blob}, 3000000), '","event":"e"}}') AS doc"""
    )
    assert collect_sorted_rows(parsing.parse_events(docs_df), "id", "event") == [
        (1, "e"),
        (2, "e"),
    ]
    assert collect_sorted_rows(parsing.extract_envelope(docs_df), "id") == [
        ("1",),
        ("2",),
    ]
    assert collect_sorted_rows(parsing.flatten_audited(docs_df), "id", "_error") == [
        (1, None),
        (None, "user is not an object"),
    ]
    messages_df = docs_df.selectExpr("binary('k') AS key", "binary(doc) AS value")
    assert collect_sorted_rows(
        decode_messages(messages_df, "id INT, list ARRAY<INT>"), "id", "list"
    ) == [(1, None), (2, [3, None])]
    assert (
        collect_sorted_rows(
            json_shape.extract_top_level_fields(docs_df, "doc").filter("field = 'blob'")
        )
        == [("blob", "string")] * 2
    )
    assert (
        collect_sorted_rows(infer_json(docs_df, "doc").rows.selectExpr("length(blob)"))
        == [(21_000_000,)] * 2
    )
    truncated_df = docs_df.selectExpr("left(doc, 23000000) AS doc")
    assert json_shape.extract_top_level_fields(truncated_df, "doc").isEmpty()


def test_readable_flag_matches_stdlib_parser_on_fuzzed_documents(frame):
    valid_doc = '{"id":1,"user":{"name":"a","x":[1,{"y":null}]},"tags":["a",2],"other":{"b":[true]},"event":"e"}'
    rng, fuzzed_docs = random.Random(5), set()
    while len(fuzzed_docs) < 3000:
        pos = rng.randrange(len(valid_doc))
        fuzzed_docs.add(
            valid_doc[:pos]
            + rng.choice(["", *'{}[]",:1x\\ '])
            + valid_doc[pos + rng.randrange(4) :]
        )

    def is_readable(text: str) -> bool:
        try:
            return isinstance(json.JSONDecoder().raw_decode(text.lstrip())[0], dict)
        except ValueError:
            return False

    parsed_df = parse_json(
        frame("doc STRING", fuzzed_docs),
        "doc",
        parsing.EVENT_SCHEMA,
        readable_column="readable",
    )
    assert dict(collect_sorted_rows(parsed_df, "doc", "readable")) == {
        text: is_readable(text) for text in fuzzed_docs
    }


def test_element_type_mismatch_does_not_affect_other_elements(frame):
    doc = '{"list":[1,"2",[3],4],"grid":[[1,"x"],"[2]",null],"by":{"a":1.5,"b":"no"},"Last":7,"last":8}'
    schema = "list ARRAY<INT>, grid ARRAY<ARRAY<INT>>, by MAP<STRING, DOUBLE>, last INT, absent ARRAY<INT>"
    assert collect_sorted_rows(
        parse_json(frame("doc STRING", [doc]), "doc", schema), "parsed.*"
    ) == [
        (
            [1, None, None, 4],
            [[1, None], None, None],
            [("a", 1.5), ("b", None)],
            8,
            None,
        )
    ]


def test_field_type_mismatch_does_not_affect_other_fields(frame):
    docs_df = frame(
        "doc STRING",
        [
            '{"n":"1","inner":{"x":[],"y":2.5},"ok":true}',
            '{"n":1,"inner":7}',
            '{"n":2}',
        ],
    )
    parsed_df = parse_json(
        docs_df,
        "doc",
        "n INT, inner STRUCT<x: INT, y: DOUBLE>, ok BOOLEAN",
        "p",
        "readable",
        "conforms",
    )
    assert collect_sorted_rows(
        parsed_df, "p.n", "p.inner.y", "p.ok", "readable", "conforms"
    ) == in_order(
        [
            (None, 2.5, True, True, False),
            (1, None, None, True, False),
            (2, None, None, True, True),
        ]
    )


def test_audited_events_include_error_messages(frame):
    expected_errors = {
        "{}": None,
        '{"id":null,"user":null,"tags":[null]}': None,
        '{"id":"1"}': "id is not a 64-bit whole number",
        '{"id":1,"user":""}': "user is not an object",
        '{"tags":null}': "tags is not an array",
        '{"tags":"[]"}': "tags is not an array",
    }
    audited_df = parsing.flatten_audited(
        frame("doc STRING", expected_errors).selectExpr("doc", "doc AS text")
    )
    assert dict(collect_sorted_rows(audited_df, "text", "_error")) == expected_errors


def test_paths_can_index_arrays_overlap_and_differ_in_case(frame):
    docs_df = frame(
        "doc STRING",
        [
            '{"a": {"b": 20.0, "B": "x"}, "list": [{"n": 1}], "c": {"d": null}}',
            '{"a":{"b":1}',
        ],
    )
    paths = {
        "whole": "$.a",
        "inner": "$.a.b",
        "upper": "a.B",
        "first": "$.list[0].n",
        "void": "c.d",
    }
    assert collect_sorted_rows(
        extract_paths(docs_df, "doc", paths), *paths
    ) == in_order([('{"b":20.0,"B":"x"}', "20.0", "x", "1", None), (None,) * 5])


def test_invalid_utf8_is_replaced_in_message_keys_and_rejected_in_values(frame):
    messages_df = frame(
        "key BINARY, value BINARY",
        [(b"a\xffb", b'{"n":1}'), (b"", b'{"n":2,"x":"\xff"}'), (None, None)],
    )
    assert collect_sorted_rows(
        decode_messages(messages_df, "n BIGINT"), "message_key", "n"
    ) == in_order([("a�b", 1), ("", None), (None, None)])


def random_value(rng: random.Random, depth: int):
    if depth and rng.random() < 0.75:
        fields = {
            name: random_value(rng, depth - 1)
            for name in rng.sample("aAb\xe9", rng.randrange(4))
        }
        return fields if rng.random() < 0.6 else list(fields.values())
    return rng.choice([None, None, 1, 1, -(2**63), 2.5, "x", True])


def brute_force_types(values: list, path: str) -> dict[str, str]:
    python_types = {type(value) for value in values} - {type(None)}
    if python_types == {dict}:
        names = {name for value in values if value for name in value}
        field_types = (
            brute_force_types([(v or {}).get(name) for v in values], f"{path}.{name}")
            for name in names
        )
        return {path: "struct"} | {
            key: dtype for types in field_types for key, dtype in types.items()
        }
    if python_types == {list}:
        return {path: "array"} | brute_force_types(
            [item for value in values for item in value or []], f"{path}[]"
        )
    spark_types = {
        (int,): "bigint",
        (float,): "double",
        (float, int): "double",
        (bool,): "boolean",
    }
    return {path: spark_types.get(tuple(sorted(python_types, key=str)), "string")}


def test_inferred_types_match_brute_force(frame):
    rng = random.Random(3)
    groups = {
        g: [{"v": random_value(rng, 4)} for _ in range(1 + g % 3)] for g in range(150)
    }
    docs_df = frame(
        "g INT, doc STRING",
        [(g, json.dumps(doc)) for g, docs in groups.items() for doc in docs],
    )
    actual_df = json_shape.format_paths(
        json_shape.infer_path_types(docs_df.repartition(3), "doc", ["g"]), ["g"]
    )
    expected = [
        (g, path, dtype)
        for g, group_docs in groups.items()
        for path, dtype in brute_force_types(
            [doc["v"] for doc in group_docs], "v"
        ).items()
    ]
    assert collect_sorted_rows(actual_df) == in_order(expected)


def test_leaf_extraction_handles_deep_nesting_and_extreme_values(frame):
    deep_doc = '{"a":' * 600 + "[[],{}]" + "}" * 600
    extreme_doc = (
        '{"big":9223372036854775808,"long":1'
        + "0" * 5000
        + ',"half":"\\ud800","Zero":-0,"no":false,"":null}'
    )
    assert collect_sorted_rows(
        json_shape.extract_leaf_values(
            frame("doc STRING", [deep_doc, extreme_doc]), "doc"
        )
    ) == in_order(
        [
            ("$" + ".a" * 600 + "[0]", "array", None, None),
            ("$" + ".a" * 600 + "[1]", "struct", None, None),
            ("$.big", "double", None, 2.0**63),
            ("$.long", "double", None, float("inf")),
            ("$.half", "string", "?", None),
            ("$.Zero", "bigint", "0", None),
            ("$.no", "boolean", "false", None),
            ("$.", "null", None, None),
        ]
    )


@pytest.mark.parametrize("source", ["files", "rdd"])
def test_read_json_returns_writable_dataframe_with_sorted_fields(
    spark, workspace, tmp_path, source
):
    docs = [
        '{"n":1,"user":{"tier":"a","name":"b"},"tags":[],"none":{}}',
        '{"n":2.5,"tags":["x"],"N":true}',
        "oops",
    ]
    (tmp_path / "docs.json").write_text("\n".join(docs))
    df = read_json(
        spark,
        str(tmp_path) if source == "files" else spark.sparkContext.parallelize(docs, 2),
    ).rows
    df.write.saveAsTable(workspace.table("docs"))
    stored_df = spark.table(workspace.table("docs"))
    assert [name.partition("_")[0] for name in stored_df.columns[:-1]] == [
        "N",
        "n",
        "none",
        "tags",
        "user",
    ]
    assert stored_df.schema["user"].dataType.names == ["name", "tier"]
    assert collect_sorted_rows(stored_df) == in_order(
        [
            (None, 1.0, "{}", [], {"name": "b", "tier": "a"}, None),
            (True, 2.5, None, ["x"], None, None),
            (None, None, None, None, None, "oops"),
        ]
    )


def make_nested_json(depth: int, value: str = "1") -> str:
    return '{"a":' * depth + value + "}" * depth


def test_wide_object_falls_back_to_variant_and_reports_all_paths(frame):
    docs = [
        json.dumps({"id": i, "wide": {f"key{i}": i}, "user": {"name": "n"}})
        for i in range(10_050)
    ]
    inferred = infer_json(frame("doc STRING", docs), "doc")
    assert inferred.paths.count() == 10_054
    assert inferred.rows.dtypes[:3] == [
        ("id", "bigint"),
        ("user", "struct<name:string>"),
        ("wide", "variant"),
    ]
    assert collect_sorted_rows(
        inferred.rows.filter("id = 7").selectExpr("to_json(wide)")
    ) == [('{"key7":7}',)]


def test_documents_exceeding_field_limit_are_stored_in_one_column(frame):
    docs = [f'{{"key{i}":{i}}}' for i in range(5)]
    inferred = infer_json(frame("doc STRING", [*docs, "oops"]), "doc", typed_fields=3)
    assert inferred.paths.count() == 5
    assert collect_sorted_rows(
        inferred.rows.selectExpr("coalesce(to_json(_document), _corrupt_record)")
    ) == in_order(zip([*docs, "oops"]))


def test_deeply_nested_object_falls_back_to_variant_and_reports_all_paths(
    spark, frame, workspace
):
    inferred = infer_json(frame("doc STRING", [make_nested_json(400)]), "doc")
    assert inferred.paths.count() == 400
    inferred.rows.write.saveAsTable(workspace.table("deep"))
    assert collect_sorted_rows(
        spark.table(workspace.table("deep")).selectExpr("to_json(struct(a))")
    ) == [(make_nested_json(400),)]


def test_leaf_extraction_works_beyond_spark_parser_depth_limit(frame):
    docs_df = frame(
        "doc STRING",
        [
            make_nested_json(20_000),
            make_nested_json(20_000)[:-1],
            make_nested_json(20_000, ""),
            make_nested_json(1100),
        ],
    )
    assert collect_sorted_rows(
        json_shape.extract_leaf_values(docs_df, "doc"), "path"
    ) == [("$" + ".a" * depth,) for depth in (1100, 20_000)]
    assert set(
        collect_sorted_rows(
            parse_json(docs_df, "doc", "a STRING", readable_column="readable"),
            "readable",
        )
    ) == {(False,)}


def test_all_operators_ignore_trailing_text(frame):
    docs_df = frame("doc STRING", [' {"id":1} and more'])
    assert collect_sorted_rows(parsing.parse_events(docs_df), "id") == [(1,)]
    assert collect_sorted_rows(
        json_shape.extract_leaf_values(docs_df, "doc"), "path"
    ) == [("$.id",)]
    assert collect_sorted_rows(
        json_shape.extract_top_level_fields(docs_df, "doc"), "field"
    ) == [("id",)]


def test_evolving_table_loads_wide_documents_and_rejects_duplicate_keys(
    spark, frame, workspace
):
    wide_doc = json.dumps({"id": 1} | {f"f{i}": i for i in range(2100)})
    duplicate_key_doc = '{"id":2,"new":1,"new":2}'
    table_name = workspace.table("events")
    received_at = datetime.datetime(2024, 1, 1)
    report_df = EvolvingTable(spark, table_name, baseline="id BIGINT").load(
        frame(
            DOCS_SCHEMA,
            [(1, received_at, wide_doc), (2, received_at, duplicate_key_doc)],
        )
    )
    assert collect_sorted_rows(report_df, "rows_loaded") == [(1,)]
    assert collect_sorted_rows(spark.table(table_name), "id", "f2099") == [(1, "2099")]
    assert collect_sorted_rows(spark.table(f"{table_name}_unreadable"), "doc") == [
        (duplicate_key_doc,)
    ]


def test_drift_allows_only_added_fields(frame):
    batches = [(1, '{"n":1,"more":2}'), (1, '{"n":null}'), (2, '{"N":1.5}')]
    batches += [(3, '{"n":1.5}'), (3, '{"n":"x"}'), (4, "[]")]
    report_df = drift.detect_baseline_drift(
        frame("batch INT, doc STRING", batches), "doc", "n DOUBLE", "batch"
    )
    assert collect_sorted_rows(report_df) == in_order(
        [
            (1, "n", "same", "double", "bigint", True),
            (1, "more", "new", None, "bigint", True),
            (2, "n", "missing", "double", None, False),
            (2, "N", "new", None, "double", False),
            (3, "n", "retyped", "double", "mixed", False),
        ]
    )


def test_schema_evolution_adds_columns_across_loads(spark, frame, workspace):
    def make_batch(day, *docs):
        return [
            (day * 10 + i, datetime.datetime(2024, 1, day), doc)
            for i, doc in enumerate(docs)
        ]

    table_name = workspace.table("events")
    table = EvolvingTable(spark, table_name, baseline="id BIGINT")
    table.load(
        frame(
            DOCS_SCHEMA,
            make_batch(1, '{"id":1}', "cut")
            + make_batch(2, '{"id":2,"rank":1.5}')
            + make_batch(3, '{"id":"3","held":1}'),
        )
    )
    report_df = table.load(
        frame(
            DOCS_SCHEMA,
            make_batch(4, '{"id":4,"rank":[1],"Rank":"x"}')
            + make_batch(5, '{"id":5,"Rank":"y"}'),
        )
    )

    assert [row[1:] for row in collect_sorted_rows(report_df)] == [
        (True, 1, 0, "Rank"),
        (True, 1, 0, ""),
    ]
    stored_df = spark.table(table_name).drop("_doc_id", "_received_at", "_batch_day")
    assert collect_sorted_rows(stored_df) == [
        (1, None, None),
        (2, "1.5", None),
        (4, "[1]", "x"),
        (5, None, "y"),
    ]
    assert collect_sorted_rows(spark.table(f"{table_name}_quarantine"), "doc") == [
        ('{"id":"3","held":1}',)
    ]
    assert collect_sorted_rows(spark.table(f"{table_name}_unreadable"), "doc") == [
        ("cut",)
    ]
