"""Parse JSON documents and binary messages against a declared schema, in batch or streaming.

See ``functions.json`` for the definition of a *readable* document. A field declared as a string accepts
any value: JSON strings yield their content, and other values are serialized as compact JSON.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedwright.functions import json
from feedwright.functions.sql import bind_variable, identifier, literal, once
from feedwright.operators.reshape import flatten_struct
from feedwright.schemas import Schema, as_struct

# Spark's parser stores the raw text in this field on any parse error.
_CORRUPT_RECORD_FIELD = StructField("_feedwright_fault", StringType())
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Keep the nesting depth limit: the parser cannot serialize deeper values as strings and would lose its position.
    **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1)),
}


def parse_json(
    df: DataFrame,
    column: str,
    schema: Schema,
    output_column: str = "parsed",
    readable_column: str | None = None,
    conforms_column: str | None = None,
    strict: bool = False,
    inferred: bool = False,
) -> DataFrame:
    """Parse the JSON in ``column`` into the struct ``output_column``. Invalid input never fails the job.

    A type mismatch nulls only the affected field or element. An unreadable document yields a null struct,
    even if it starts with valid JSON. The optional ``readable_column`` flags readable documents, and
    ``conforms_column`` flags those that also have no type mismatches.

    Conforming documents are parsed once; only errors trigger further parsing. For duplicate keys the last value
    is used, unless ``strict`` is set, which marks them unreadable at the cost of parsing every document twice.
    Set ``inferred`` if the schema was inferred from these documents: all arrays then match, allowing a smaller plan.
    """
    document = identifier(column)
    struct = as_struct(schema)
    conforms = f"(_json IS NOT NULL AND _json.{_CORRUPT_RECORD_FIELD.name} IS NULL)"
    # Parsing with no data fields can only fail on syntax, which separates syntax errors from type mismatches.
    is_well_formed = f"{_from_json(document, StructType([_CORRUPT_RECORD_FIELD]))}.{_CORRUPT_RECORD_FIELD.name} IS NULL"
    is_readable = (
        json.is_readable(document)
        if strict
        else f"IF(_json IS NULL, FALSE, {conforms} OR {is_well_formed})"
    )
    parsed = df.withColumn(
        "_json",
        from_json(
            document, StructType([*struct, _CORRUPT_RECORD_FIELD]), _PARSER_OPTIONS
        ),
    )
    parsed = parsed.selectExpr("*", f"{once(is_readable)} AS _is_readable")

    payload = (
        col("_json").dropFields(_CORRUPT_RECORD_FIELD.name)
        if len(struct)
        else F.struct()
    )
    if _has_typed_elements(struct) and not inferred:
        payload = when(expr(conforms), payload).otherwise(
            expr(_parse_per_element(document, struct))
        )
    new_columns = {output_column: when(expr("_is_readable"), payload)}
    if readable_column:
        new_columns[readable_column] = expr("_is_readable")
    if conforms_column:
        new_columns[conforms_column] = expr(f"_is_readable AND {conforms}")
    return parsed.withColumns(new_columns).drop("_json", "_is_readable")


def extract_paths(
    df: DataFrame,
    column: str,
    paths: Mapping[str, str],
    readable_column: str | None = None,
) -> DataFrame:
    """Add one string column per entry of ``paths``, such as ``{"source": "$.metadata.source"}``.

    A value is null if it is missing or JSON null, or if the document is unreadable. Simple dotted
    paths share a single parse of the document; a path with brackets, or one nested under another
    requested path, requires a separate parse.
    """
    segments = {
        name: path.removeprefix("$.").split(".") for name, path in paths.items()
    }
    tree: dict = {}
    value_exprs = {}
    for name, path in paths.items():
        if _can_share_schema(path, segments[name], list(segments.values())):
            node = tree
            for segment in segments[name]:
                node = node.setdefault(segment, {})
            value_exprs[name] = ".".join(["_paths", *map(identifier, segments[name])])
        else:
            json_path = literal(path if path.startswith("$") else f"$.{path}")
            value_exprs[name] = (
                f"IF(_paths IS NULL, NULL, get_json_object({identifier(column)}, {json_path}))"
            )
    parsed = parse_json(
        df, column, _build_string_schema(tree), "_paths", readable_column
    )
    return parsed.withColumns(
        {name: expr(sql) for name, sql in value_exprs.items()}
    ).drop("_paths")


def decode_messages(
    df: DataFrame,
    schema: Schema,
    key_column: str = "key",
    value_column: str = "value",
    readable_column: str | None = None,
) -> DataFrame:
    """Decode binary key/value messages, adding ``message_key`` and the payload fields as columns.

    Invalid UTF-8 in a key is replaced with U+FFFD. A value that is null, invalid UTF-8 or unreadable JSON
    yields null fields.
    """
    decoded = df.selectExpr(
        "*",
        f"make_valid_utf8(CAST({identifier(key_column)} AS STRING)) AS message_key",
        f"{json.decode_utf8(identifier(value_column))} AS _payload_text",
    )
    parsed = parse_json(decoded, "_payload_text", schema, "_payload", readable_column)
    return flatten_struct(parsed.drop("_payload_text"), "_payload")


def _from_json(json_expr: str, data_type: DataType) -> str:
    options = ", ".join(
        literal(part) for option in _PARSER_OPTIONS.items() for part in option
    )
    return f"from_json({json_expr}, {literal(data_type.json())}, map({options}))"


def _has_typed_elements(data_type: DataType) -> bool:
    """Return whether the type contains an array or map whose elements can have a type mismatch."""
    match data_type:
        case StructType():
            return any(_has_typed_elements(field.dataType) for field in data_type)
        case ArrayType(elementType=element) | MapType(valueType=element):
            return not isinstance(element, (StringType, VariantType))
    return False


def _parse_per_element(json_expr: str, struct: StructType, depth: int = 0) -> str:
    """Return SQL that parses a JSON object, handling each array and map element separately.

    On an element type mismatch, Spark's parser discards the whole array and loses its position in the document.
    Reading elements as strings cannot fail. The array's raw JSON then distinguishes real strings from serialized values.
    """
    if not _has_typed_elements(struct):
        return _from_json(json_expr, struct)
    parsed, variants, item, key = (
        f"_{name}{depth}" for name in ("parses", "variants", "item", "key")
    )

    def parse_element(index: str, element_type: DataType) -> str:
        variant = f"try_element_at({variants}, {index})"
        element_json = (
            f"IF({json.json_type_of(variant)} = 'string', to_json({variant}), {item})"
        )
        wrapper_schema = StructType([StructField("v", element_type)])
        return (
            _parse_per_element(
                f"""concat('{{"v":', {element_json}, '}}')""", wrapper_schema, depth + 1
            )
            + ".v"
        )

    def build_typed_expr(path: str, data_type: DataType) -> str:
        relaxed = f"{parsed}.loose{path}"
        collection = f"try_parse_json({parsed}.whole{path})"
        if not _has_typed_elements(data_type):
            return relaxed
        if isinstance(data_type, ArrayType):
            typed = f"transform({relaxed}, ({item}, {key}) -> {parse_element(f'{key} + 1', data_type.elementType)})"
            return bind_variable(
                variants, f"try_cast({collection} AS ARRAY<VARIANT>)", typed
            )
        if isinstance(data_type, MapType):
            typed = f"transform_values({relaxed}, ({key}, {item}) -> {parse_element(key, data_type.valueType)})"
            return bind_variable(
                variants, f"try_cast({collection} AS MAP<STRING, VARIANT>)", typed
            )
        fields = (
            f"{literal(f.name)}, {build_typed_expr(f'{path}.{identifier(f.name)}', f.dataType)}"
            for f in data_type
        )
        return f"IF({relaxed} IS NULL, NULL, named_struct({', '.join(fields)}))"

    relaxed, raw = (
        _from_json(json_expr, _relax_element_types(struct, collections_as_strings))
        for collections_as_strings in (False, True)
    )
    return bind_variable(
        parsed,
        f"named_struct('loose', {relaxed}, 'whole', {raw})",
        build_typed_expr("", struct),
    )


def _relax_element_types(data_type: DataType, collections_as_strings: bool) -> DataType:
    """Replace typed array and map elements with strings, or the whole collection if ``collections_as_strings``."""
    if not _has_typed_elements(data_type):
        return data_type
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name,
                    _relax_element_types(field.dataType, collections_as_strings),
                )
                for field in data_type
            ]
        )
    if collections_as_strings:
        return StringType()
    return (
        ArrayType(StringType())
        if isinstance(data_type, ArrayType)
        else MapType(StringType(), StringType())
    )


def _can_share_schema(
    path: str, segments: list[str], all_segments: list[list[str]]
) -> bool:
    """Return whether a path can share a struct schema with the others, given case-insensitive field names."""
    if path == "$" or "[" in path or "*" in path:
        return False
    for other in all_segments:
        first_diff = next(((a, b) for a, b in zip(segments, other) if a != b), None)
        if (
            first_diff[0].lower() == first_diff[1].lower()
            if first_diff
            else len(other) < len(segments)
        ):
            return False
    return True


def _build_string_schema(tree: dict) -> StructType:
    return StructType(
        [
            StructField(
                name, _build_string_schema(subtree) if subtree else StringType()
            )
            for name, subtree in tree.items()
        ]
    )
