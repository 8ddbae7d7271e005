"""Flatten struct, array and map columns into top-level columns and rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, literal
from feedwright.functions.text import ascii_upper, trimmed


def flatten_struct(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Replace a struct column with its fields, which are all null where the struct is null."""
    select_exprs = []
    for name in df.columns:
        if name != column:
            select_exprs.append(identifier(name))
            continue
        for field_name in df.schema[column].dataType.names:
            path = f"{identifier(column)}.{identifier(field_name)}"
            select_exprs.append(f"{path} AS {identifier(prefix + field_name)}")
    return df.selectExpr(*select_exprs)


def select_paths(df: DataFrame, *paths: str) -> DataFrame:
    """Select columns and struct fields by dotted path, naming each after its last path segment."""
    return df.selectExpr(
        *(".".join(map(identifier, path.split("."))) for path in paths)
    )


def explode_array(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Replace an array column with one row per element. Null or empty arrays produce no rows."""
    passthrough = (identifier(name) for name in df.columns if name != column)
    return df.selectExpr(
        *passthrough, f"explode({identifier(column)}) AS {identifier(output_column)}"
    )


def project_keys(
    df: DataFrame, column: str, keys: Sequence[str], respelled: bool = False
) -> DataFrame:
    """Replace a map column with one column per expected key. Missing keys produce null.

    If ``respelled`` is true, a missing key falls back to one that differs only in padding or
    ASCII case. If several keys match, the lexicographically smallest is used.
    """
    map_column = identifier(column)

    def resolve_key(key: str) -> str:
        if not respelled:
            return key
        matching_keys = f"filter(map_keys({map_column}), other -> {ascii_upper(trimmed('other'))} = {ascii_upper(key)})"
        return f"IF(map_contains_key({map_column}, {key}), {key}, array_min({matching_keys}))"

    passthrough = (identifier(name) for name in df.columns if name != column)
    values = (
        f"try_element_at({map_column}, {resolve_key(literal(key))}) AS {identifier(key)}"
        for key in keys
    )
    return df.selectExpr(*passthrough, *values)
