"""Infer the fields, paths and leaf values of JSON documents without a schema.

Top-level fields are extracted with Spark's variant functions. SQL cannot recurse into a value, so
operators that handle arbitrary nesting traverse the documents in Python, one Arrow batch at a time.
"""

import json
import json.scanner
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedwright.functions.json import (
    json_type_of,
    merge_json_types,
    parse_object_structure,
)
from feedwright.functions.sql import identifier, named_columns, once
from feedwright.operators.joins import null_safe_join_condition
from feedwright.schemas import as_struct
from feedwright.workspace import checkpoint

PARENT_PATH = "slice(steps, 1, size(steps) - 1)"

_SPARK_TYPE_NAMES = {
    int: "bigint",
    float: "double",
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "struct",
    type(None): None,
}


def extract_top_level_fields(
    df: DataFrame, column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_columns``, ``field`` and ``kind`` for each top-level field of each parseable document.

    JSON null has a null ``kind``. An empty object produces one row with a null ``field``, so
    every parseable document appears in the output. Supports streaming DataFrames.
    """
    passthrough = list(map(identifier, keep_columns))
    objects = df.selectExpr(
        *passthrough, f"{once(parse_object_structure(identifier(column)))} AS _object"
    )
    fields = df.sparkSession.tvf.variant_explode_outer(col("_object").outer()).toDF(
        "_place", "field", "_value"
    )
    return (
        objects.filter("_object IS NOT NULL")
        .lateralJoin(fields)
        .selectExpr(*passthrough, "field", f"{once(json_type_of('_value'))} AS kind")
    )


def infer_path_types(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Infer the merged ``data_type`` of every path in the parseable documents, per group.

    Paths are returned as ``steps``: field names, with null representing array elements. A path
    with conflicting types falls back to string, and its descendants are omitted. Paths are
    deduplicated within each task, so shuffle size scales with the schema rather than the data.
    """
    return prune_paths(infer_all_path_types(df, column, by), by)


def infer_all_path_types(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``infer_path_types``, but checkpoint the result and keep the root path and descendants of type conflicts."""
    observed_types = df.select(*by, column).mapInArrow(
        _iter_distinct_paths,
        _build_output_schema(df, by, "steps ARRAY<STRING>, kind STRING"),
    )
    return checkpoint(
        observed_types.groupBy(*by, "steps").agg(
            *named_columns(data_type=merge_json_types("kind"))
        )
    )


def prune_paths(path_types: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop the root path and descendants of type conflicts from the result of ``infer_all_path_types``."""
    parents = (
        path_types.filter("size(steps) > 0")
        .selectExpr(*by, f"{PARENT_PATH} AS ancestor")
        .alias("parents")
    )
    strings = (
        path_types.filter("data_type = 'string'")
        .selectExpr(*by, "steps AS ancestor")
        .alias("strings")
    )
    conflicts = checkpoint(
        strings.join(
            parents,
            null_safe_join_condition("strings", "parents", [*by, "ancestor"]),
            "semi",
        )
    )
    # Only check depths that have a conflict; otherwise the cost is cubic in the nesting depth.
    depths = ", ".join(
        str(row[0])
        for row in conflicts.selectExpr("size(ancestor)").distinct().collect()
    )
    ancestor_depths = (
        f"filter(CAST(array({depths}) AS ARRAY<INT>), depth -> depth < size(steps))"
    )
    ancestors = f"explode(transform({ancestor_depths}, depth -> slice(steps, 1, depth))) AS ancestor"
    lineage = path_types.selectExpr(*by, "steps", ancestors).alias("lineage")
    descendants = lineage.join(
        conflicts.alias("conflicts"),
        null_safe_join_condition("lineage", "conflicts", [*by, "ancestor"]),
        "semi",
    )
    non_root = path_types.filter("size(steps) > 0").alias("listed")
    return non_root.join(
        descendants.alias("hidden"),
        null_safe_join_condition("listed", "hidden", [*by, "steps"]),
        "anti",
    )


def format_paths(
    path_types: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Spell each path as text, such as ``payload.goods[].sku``.

    A member name with a dot can spell like a nested path; the types of the two are then merged.
    ``extra`` names further aggregates over the paths of one spelling.
    """
    path = "substring(concat_ws('', transform(steps, step -> coalesce('.' || step, '[]'))), 2)"
    formatted = path_types.selectExpr("*", f"{path} AS path")
    return formatted.groupBy(*by, "path").agg(
        *named_columns(data_type=merge_json_types("data_type"), **extra_aggs)
    )


def count_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the non-null values at each path (``steps``) as ``value_count``, omitting paths with none.

    Array elements are counted individually. The empty root path counts the parseable documents.
    """
    output_schema = _build_output_schema(df, by, "steps ARRAY<STRING>, n BIGINT")
    partial_counts = df.select(*by, column).mapInArrow(
        _iter_value_counts, output_schema
    )
    return partial_counts.groupBy(*by, "steps").agg(
        *named_columns(value_count="sum(n)")
    )


def extract_leaf_values(
    df: DataFrame, column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scalar, null or empty container in each parseable document, at any depth.

    ``path`` has the form ``$.payload.goods[1].sku``. Doubles are in ``double_value``; strings,
    integers and booleans are in ``text_value``.
    """
    leaf_ddl = "path STRING, kind STRING, text_value STRING, double_value DOUBLE"
    return df.select(*keep_columns, column).mapInArrow(
        _iter_leaf_values, _build_output_schema(df, keep_columns, leaf_ddl)
    )


def _build_output_schema(
    df: DataFrame, keep_columns: Sequence[str], extra_ddl: str
) -> StructType:
    return StructType(
        [*(df.schema[name] for name in keep_columns), *as_struct(extra_ddl)]
    )


def _iter_json_objects(batch: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
    """Yield the row index and parsed content of each JSON object in the batch's last column."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def parse_bigint_or_double(digits: str) -> int | float:
        if len(digits) < 19 or (len(digits) < 21 and -(2**63) <= int(digits) < 2**63):
            return int(digits)
        return float(digits)

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("A member name is repeated")
        return obj

    decoder = json.JSONDecoder(
        parse_constant=reject_constant,
        parse_int=parse_bigint_or_double,
        object_pairs_hook=reject_duplicate_keys,
    )
    texts = batch.column(batch.num_columns - 1).cast(pa.large_binary())
    for row, text in enumerate(texts.to_pylist()):
        try:
            document = _decode(
                decoder, (text or b"").decode(errors="replace").lstrip(" \t\r\n")
            )
        except ValueError:
            continue
        if type(document) is dict:
            yield row, document


def _decode(decoder: json.JSONDecoder, text: str) -> object:
    """Decode the JSON value at the start of ``text``, regardless of nesting depth."""
    try:
        return decoder.raw_decode(text)[0]
    except RecursionError:
        # Fall back to the standard library's pure-Python scanner, which is slower but not limited by the C stack.
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            return json.scanner.py_make_scanner(decoder)(text, 0)[0]
        except StopIteration:
            raise ValueError("A value is missing") from None
        finally:
            sys.setrecursionlimit(original_limit)


def _to_string_array(texts: list[str | None]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        # JSON allows unpaired surrogates, which UTF-8 cannot encode. Replace them with "?", as the JVM does.
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )


def _iter_distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.columns[:-1]
        groups = list(zip(*(key.to_pylist() for key in keys))) or [()] * batch.num_rows
        trees = {}
        for row, document in _iter_json_objects(batch):
            if groups[row] not in trees:
                trees[groups[row]] = (row, (set(), {}))
            _record_types(document, trees[groups[row]][1])

        row_indices = []
        offsets = [0]
        steps = []
        type_names = []
        stack = [(row, (), tree) for row, tree in trees.values()]
        while stack:
            row, path, (python_types, children) = stack.pop()
            stack.extend(
                (row, (*path, step), child) for step, child in children.items()
            )
            for type_name in [_SPARK_TYPE_NAMES[cls] for cls in python_types] or [None]:
                row_indices.append(row)
                steps.extend(path)
                offsets.append(len(steps))
                type_names.append(type_name)
        paths = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), _to_string_array(steps)
        )
        yield _build_output_batch(
            batch, row_indices, steps=paths, kind=_to_string_array(type_names)
        )


def _record_types(document: dict, tree: tuple[set, dict]) -> None:
    """Record a document's Python types in a tree of (observed types, children by path step) nodes."""
    stack = [(document, tree)]
    while stack:
        value, (python_types, children) = stack.pop()
        python_types.add(type(value))
        if type(value) is dict:
            for name, member in value.items():
                stack.append(
                    (
                        member,
                        children.get(name) or children.setdefault(name, (set(), {})),
                    )
                )
        elif type(value) is list:
            element_node = children.setdefault(None, (set(), {}))
            stack.extend([(element, element_node) for element in value])


def _iter_value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            list(zip(*(key.to_pylist() for key in batch.columns[:-1])))
            or [()] * batch.num_rows
        )
        first_row_by_group, counts = {}, Counter()
        for row, document in _iter_json_objects(batch):
            first_row = first_row_by_group.setdefault(groups[row], row)
            stack = [((), document)]
            while stack:
                path, value = stack.pop()
                if value is not None:
                    counts[first_row, path] += 1
                if type(value) is dict:
                    stack.extend(
                        [((*path, name), member) for name, member in value.items()]
                    )
                elif type(value) is list:
                    stack.extend([((*path, None), element) for element in value])
        offsets = pa.array(
            accumulate((len(path) for _, path in counts), initial=0), pa.int32()
        )
        paths = pa.ListArray.from_arrays(
            offsets, _to_string_array([step for _, path in counts for step in path])
        )
        yield _build_output_batch(
            batch,
            [row for row, _ in counts],
            steps=paths,
            n=pa.array(counts.values(), pa.int64()),
        )


def _iter_leaf_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, paths, values = [], [], []
        for row, document in _iter_json_objects(batch):
            stack = [(f"$.{name}", member) for name, member in document.items()]
            while stack:
                path, value = stack.pop()
                if type(value) is dict and value:
                    stack.extend(
                        [(f"{path}.{name}", member) for name, member in value.items()]
                    )
                elif type(value) is list and value:
                    stack.extend(
                        [(f"{path}[{i}]", element) for i, element in enumerate(value)]
                    )
                else:
                    row_indices.append(row)
                    paths.append(path)
                    values.append(value)
        texts = [
            (
                value
                if type(value) is str
                else str(value).lower() if isinstance(value, int) else None
            )
            for value in values
        ]
        yield _build_output_batch(
            batch,
            row_indices,
            path=_to_string_array(paths),
            kind=_to_string_array(
                [_SPARK_TYPE_NAMES[type(value)] or "null" for value in values]
            ),
            text_value=_to_string_array(texts),
            double_value=pa.array(
                [v if type(v) is float else None for v in values], pa.float64()
            ),
        )


def _build_output_batch(
    batch: pa.RecordBatch, row_indices: list[int], **columns: pa.Array
) -> pa.RecordBatch:
    """Combine ``columns`` with the passthrough columns of the input rows at ``row_indices``."""
    indices = pa.array(row_indices, pa.int64())
    passthrough = {
        name: batch.column(name).take(indices) for name in batch.schema.names[:-1]
    }
    return pa.RecordBatch.from_pydict(passthrough | columns)
