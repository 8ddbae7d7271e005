"""Infer a schema from JSON documents and parse them into a typed table."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedwright.functions.json import parse_object
from feedwright.functions.sql import identifier, named_columns
from feedwright.operators import documents, json_shape
from feedwright.schemas import column_names
from feedwright.workspace import checkpoint

CORRUPT_RECORD_COLUMN = "_corrupt_record"
DOCUMENT_COLUMN = "_document"
MAX_TYPED_FIELDS = 5000
MAX_TYPED_DEPTH = 32

_LEAF_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "variant": VariantType(),
}


@dataclass(frozen=True)
class InferredJson:
    """``rows`` has one typed row per document; ``paths`` lists every ``path`` and ``data_type``."""

    rows: DataFrame
    paths: DataFrame


@dataclass(frozen=True)
class JsonLayout:
    """Document storage layout: the ``members`` schema with original field names, or variants if it is ``None``."""

    members: StructType | None

    @classmethod
    def of(cls, paths: DataFrame, typed_fields: int = MAX_TYPED_FIELDS) -> "JsonLayout":
        """Build a layout from a materialized result of ``json_shape.infer_path_types``."""
        typed_paths = _select_typed_paths(paths, typed_fields)
        return cls(
            _build_schema(typed_paths) if typed_paths or paths.isEmpty() else None
        )

    def parse(
        self, df: DataFrame, column: str, keep: Sequence[str] = (), strict: bool = True
    ) -> DataFrame:
        """Return the ``keep`` columns, the parsed fields with sanitized names, and the raw text of corrupt records."""
        passthrough_cols = list(map(identifier, keep))
        json_col = identifier(column)
        input_df = df.select(*passthrough_cols, json_col)
        corrupt_record_expr = (
            f"IF(_parsed IS NULL, {json_col}, NULL) AS {CORRUPT_RECORD_COLUMN}"
        )
        if self.members is None:
            parsed_df = input_df.selectExpr("*", f"{parse_object(json_col)} AS _parsed")
            return parsed_df.selectExpr(
                *passthrough_cols, f"_parsed AS {DOCUMENT_COLUMN}", corrupt_record_expr
            )
        parsed_df = documents.parse_json(
            input_df, column, self.members, "_parsed", strict=strict, inferred=True
        )
        sanitized_col = col("_parsed").cast(
            _sanitize_field_names(self.members, taken=[*keep, CORRUPT_RECORD_COLUMN])
        )
        return parsed_df.withColumn("_parsed", sanitized_col).selectExpr(
            *passthrough_cols, "_parsed.*", corrupt_record_expr
        )

    def as_text(self, columns: Sequence[str]) -> Column:
        """Serialize the parsed ``columns`` back to a JSON document, omitting null fields."""
        if self.members is None:
            return to_json(DOCUMENT_COLUMN)
        return to_json(struct(*map(identifier, columns)).cast(self.members))


def read_json(spark: SparkSession, source: str | list[str] | RDD) -> InferredJson:
    """Read JSON Lines files or an RDD of JSON documents, inferring the schema."""
    if isinstance(source, RDD):
        raw_df = spark.createDataFrame(source, StringType())
    else:
        raw_df = spark.read.text(source, recursiveFileLookup=True)
    return infer_json(raw_df, "value")


def infer_json(
    df: DataFrame, column: str, typed_fields: int = MAX_TYPED_FIELDS
) -> InferredJson:
    """Infer one nested schema from all documents in ``column``, and parse them with it.

    Fields are sorted by name. A malformed document produces a row of nulls with its raw text in
    ``_corrupt_record``. Unlike ``spark.read.json``, this does not treat the objects in a top-level
    array as documents, and it supports field names that differ only in case.

    ``paths`` is always complete. The schema is limited to ``typed_fields`` fields and 32 nesting levels;
    objects that exceed these limits are stored losslessly as variants. If the top level itself is
    too wide, each document is stored in a single ``_document`` variant column.
    """
    paths = checkpoint(json_shape.infer_path_types(df, column))
    return InferredJson(
        JsonLayout.of(paths, typed_fields).parse(df, column),
        json_shape.format_paths(paths),
    )


def _select_typed_paths(paths: DataFrame, max_fields: int) -> list[tuple[tuple, str]]:
    """Select the paths that become fields, by depth and then object width. Unexpanded containers become ``variant``."""
    children_df = paths.filter(f"size(steps) <= {MAX_TYPED_DEPTH + 1}").selectExpr(
        "*", f"{json_shape.PARENT_PATH} AS parent"
    )
    widths_df = children_df.groupBy("parent").agg(*named_columns(width="count(*)"))
    candidates_df = children_df.join(
        widths_df.filter(f"width <= {max_fields}"), "parent"
    ).filter(f"size(steps) <= {MAX_TYPED_DEPTH}")
    candidates_df = candidates_df.join(
        widths_df.selectExpr("parent AS steps", "TRUE AS has_members"), "steps", "left"
    )
    selected_rows = candidates_df.orderBy(
        size("steps"), "width", "parent", "steps"
    ).take(max_fields)
    types_by_path: dict[tuple, str] = {(): "struct"}
    expanded_paths = set()
    for parent, child_rows in itertools.groupby(
        selected_rows, key=lambda row: tuple(row.parent)
    ):
        child_rows = list(child_rows)
        if parent in types_by_path and len(child_rows) == child_rows[0].width:
            expanded_paths.add(parent)
            types_by_path |= {tuple(row.steps): row.data_type for row in child_rows}
    variant_paths = {
        tuple(row.steps) for row in selected_rows if row.has_members
    } - expanded_paths
    return [
        (steps, "variant" if steps in variant_paths else type_name)
        for steps, type_name in types_by_path.items()
        if steps
    ]


def _build_schema(paths: list[tuple[tuple, str]]) -> StructType:
    """Build a nested schema bottom-up from paths and their types."""
    fields_by_parent: dict[tuple, dict[str | None, DataType]] = {}

    def build_struct(fields: dict[str, DataType]) -> StructType:
        return StructType([StructField(name, fields[name]) for name in sorted(fields)])

    for steps, type_name in sorted(paths, key=lambda path: -len(path[0])):
        child_types = fields_by_parent.get(steps)
        if type_name == "array":
            data_type = ArrayType(child_types[None])
        elif type_name == "struct" and child_types:
            data_type = build_struct(child_types)
        else:
            # Empty structs cannot be written to files, so "{}" is kept as a string.
            data_type = _LEAF_TYPES.get(type_name, StringType())
        fields_by_parent.setdefault(steps[:-1], {})[steps[-1]] = data_type
    return build_struct(fields_by_parent.get((), {}))


def _sanitize_field_names(
    data_type: DataType, taken: list[str] | None = None
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_sanitize_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    sanitized_names = column_names(data_type.names, taken or ())
    return StructType(
        [
            StructField(sanitized_names[f.name], _sanitize_field_names(f.dataType))
            for f in data_type
        ]
    )
