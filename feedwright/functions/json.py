"""Detect the types of JSON values and merge the types observed across documents into one.

A JSON type is ``bigint`` (no decimal point or exponent, fits in 64 bits), ``double`` (any other number),
``string``, ``boolean``, ``array`` or ``struct``. JSON null has no type.

A text is *readable* if it starts with a well-formed JSON object. It is *strictly* readable if no object in
it has duplicate keys. Schema inference operators require this, since a duplicate key has no single type.
Strings may have any length. Spark's parser is limited to about 1,000 levels of nesting, and its variants to
1,000 digits per number, so operators built on them treat documents beyond these limits as unreadable.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

from feedwright.functions.sql import case_when, literal

# Maps the first three letters of Spark's scalar variant type names to JSON types.
_SCALAR_TYPES = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "STR": "string",
    "BOO": "boolean",
}
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_MAX_VARIANT_STRING_LENGTH = 20_000_000
_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
# Captures the text before the next string, then either an object key or the opening quote of a value.
_NEXT_STRING_PATTERN = (
    rf'\G([^"]*+)(?:("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}")'
)


def parse_object(text: str) -> str:
    """``text`` as a variant if it is one well-formed JSON object, else null."""
    return f"IF({text} RLIKE {literal(_OBJECT_START_PATTERN)}, try_parse_json({text}), NULL)"


def parse_object_structure(text: str) -> str:
    """Parse like ``parse_object``, but for keys and types only.

    If any string could exceed the variant length limit, all string values are replaced with empty strings.
    """
    blanked_text = f"regexp_replace({text}, {literal(_NEXT_STRING_PATTERN)}, {literal('$1$2$3$3')})"
    return parse_object(
        f"IF(octet_length({text}) > {_MAX_VARIANT_STRING_LENGTH}, {blanked_text}, {text})"
    )


def is_readable(text: str) -> str:
    """Check whether ``text`` is strictly readable. Never returns null."""
    return f"({parse_object_structure(text)} IS NOT NULL)"


def decode_utf8(binary: str) -> str:
    """Decode ``binary`` as UTF-8, or return null if it is invalid."""
    return f"try_validate_utf8(CAST({binary} AS STRING))"


def json_type_of(variant: str) -> str:
    """Return the JSON type of a variant value, or null for JSON null."""
    entries = ", ".join(
        f"'{prefix}', '{json_type}'" for prefix, json_type in _SCALAR_TYPES.items()
    )
    # schema_of_variant would traverse a container recursively; a cast inspects only the top level.
    containers = [
        (f"try_cast({variant} AS STRUCT<_: INT>) IS NOT NULL", "'struct'"),
        (f"try_cast({variant} AS ARRAY<VARIANT>) IS NOT NULL", "'array'"),
    ]
    return case_when(
        containers,
        f"try_element_at(map({entries}), substring(schema_of_variant({variant}), 1, 3))",
    )


def merge_json_types(
    json_type: str, mixed: str = "string", none: str = "string"
) -> str:
    """Merge a group's JSON types: bigint and double widen to double, and any other conflict returns ``mixed``."""
    distinct_types = f"array_sort(collect_set({json_type}))"
    return case_when(
        [
            (f"size({distinct_types}) = 0", literal(none)),
            (f"size({distinct_types}) = 1", f"get({distinct_types}, 0)"),
            (f"{distinct_types} = array('bigint', 'double')", "'double'"),
        ],
        otherwise=literal(mixed),
    )


def to_json_type(data_type: DataType) -> str:
    """Return the JSON type that represents values of a Spark data type."""
    match data_type:
        case IntegralType():
            return "bigint"
        case FractionalType():
            return "double"
        case BooleanType():
            return "boolean"
        case ArrayType():
            return "array"
        case StructType() | MapType():
            return "struct"
    return "string"
