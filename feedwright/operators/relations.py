"""Normalize nested rows into flat tables linked by key: a parent, plus a child per array or map at any depth."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from feedwright.functions.sql import identifier, literal, named_columns
from feedwright.schemas import Schema, as_struct

POSITION_COLUMN = "position"
VALUE_COLUMN = "value"


@dataclass(frozen=True)
class Relation:
    """A flat table for the array at ``path``, or the root table if ``path`` is empty. ``keys`` is its primary key."""

    path: tuple[str, ...]
    keys: tuple[str, ...]
    rows: DataFrame

    @property
    def name(self) -> str:
        return "_".join(self.path)


def split_relations(df: DataFrame, column: str, keys: Sequence[str]) -> list[Relation]:
    """Normalize the struct ``column`` into relations, parents before children. Rows must be unique on ``keys``.

    Struct fields become columns, such as ``user_name``. An array becomes a child table with one row per element,
    including nulls and duplicates, keyed by its parent's keys and a zero-based ``position``. Non-struct elements go
    in the ``value`` column, and a map is treated as an array of ``key`` and ``value`` structs. In descendant tables,
    an enclosing array's position is named ``<name>_position``. Name collisions raise an error.

    Each relation explodes only its own array, which avoids a Cartesian product of sibling arrays. Each recomputes
    ``df``, but reads only its own fields from a Parquet source.
    """
    relations = list(
        _iter_relations(
            df.selectExpr(*map(identifier, keys), f"{identifier(column)} AS _item"),
            (),
            tuple(keys),
        )
    )
    _check_name_collisions([relation.name for relation in relations], "tables")
    return relations


def join_relations(
    tables: Mapping[str, DataFrame],
    schema: Schema,
    keys: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Reverse ``split_relations``: return each parent's non-null ``keys`` and a ``schema`` struct as ``output_column``.

    ``tables`` maps each relation's dotted path to its rows, with the root table under the empty string. Elements
    are ordered by position, and orphaned rows are dropped. Flat tables do not distinguish null from empty, so an
    array or map with no rows is empty and a struct is never null.

    Each child is aggregated before the join, which avoids a Cartesian product of sibling arrays. Only child tables
    referenced by ``schema`` are read.
    """
    return _assemble_items(
        tables, as_struct(schema), (), tuple(keys)
    ).withColumnRenamed("_item", output_column)


def _assemble_items(
    tables: Mapping[str, DataFrame],
    item_type: DataType,
    path: tuple[str, ...],
    keys: tuple[str, ...],
) -> DataFrame:
    df = tables[".".join(path)].selectExpr(*map(identifier, keys), "struct(*) AS _row")
    child_keys = _child_keys(path, keys)
    field_exprs = {}
    sorted_elements = f"array_sort(collect_list(struct({POSITION_COLUMN}, _item)), (a, b) -> a.{POSITION_COLUMN} - b.{POSITION_COLUMN})._item"
    for i, (field_path, data_type) in enumerate(_members(item_type)):
        if isinstance(data_type, MapType):
            element_type = (
                StructType()
                .add("key", data_type.keyType)
                .add(VALUE_COLUMN, data_type.valueType)
            )
            field_exprs[field_path] = f"map_from_entries(coalesce(_child{i}, array()))"
        elif isinstance(data_type, ArrayType):
            element_type = data_type.elementType
            field_exprs[field_path] = f"coalesce(_child{i}, array())"
        else:
            field_exprs[field_path] = (
                f"_row.{identifier('_'.join(field_path) or VALUE_COLUMN)}"
            )
            continue
        child_df = _assemble_items(
            tables, element_type, path + (field_path or (VALUE_COLUMN,)), child_keys
        )
        aggregated = child_df.groupBy(*map(identifier, child_keys[:-1])).agg(
            *named_columns(_elements=sorted_elements)
        )
        df = df.join(aggregated.toDF(*keys, f"_child{i}"), list(keys), "left")
    return df.selectExpr(
        *map(identifier, keys), f"{_build_struct_expr(item_type, field_exprs)} AS _item"
    )


def _build_struct_expr(
    data_type: DataType,
    field_exprs: Mapping[tuple[str, ...], str],
    field_path: tuple[str, ...] = (),
) -> str:
    """Build a nested struct expression from ``field_exprs``, which is keyed by the paths from ``_members``."""
    if not isinstance(data_type, StructType):
        return field_exprs[field_path]
    fields = (
        f"{literal(field.name)}, {_build_struct_expr(field.dataType, field_exprs, (*field_path, field.name))}"
        for field in data_type
    )
    return f"named_struct({', '.join(fields)})"


def _child_keys(path: tuple[str, ...], keys: tuple[str, ...]) -> tuple[str, ...]:
    parent_keys = (*keys[:-1], "_".join([*path, POSITION_COLUMN])) if path else keys
    return (*parent_keys, POSITION_COLUMN)


def _iter_relations(
    df: DataFrame, path: tuple[str, ...], keys: tuple[str, ...]
) -> Iterator[Relation]:
    field_types = dict(_members(df.schema["_item"].dataType))
    scalar_paths = [
        field_path
        for field_path, data_type in field_types.items()
        if not isinstance(data_type, (ArrayType, MapType))
    ]
    names = ["_".join(field_path) or VALUE_COLUMN for field_path in scalar_paths]
    _check_name_collisions([*keys, *names], "columns")
    columns = (
        f"{_member_expr(field_path)} AS {identifier(name)}"
        for field_path, name in zip(scalar_paths, names)
    )
    yield Relation(path, keys, df.selectExpr(*map(identifier, keys), *columns))

    child_keys = _child_keys(path, keys)
    for field_path, data_type in field_types.items():
        if field_path not in scalar_paths:
            array_expr = (
                f"map_entries({_member_expr(field_path)})"
                if isinstance(data_type, MapType)
                else _member_expr(field_path)
            )
            exploded = df.selectExpr(
                *map(identifier, keys), f"posexplode({array_expr})"
            )
            yield from _iter_relations(
                exploded.toDF(*child_keys, "_item"),
                path + (field_path or (VALUE_COLUMN,)),
                child_keys,
            )


def _members(
    data_type: DataType, field_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of each non-struct field, recursing into structs only."""
    if not isinstance(data_type, StructType):
        yield field_path, data_type
        return
    for field in data_type:
        yield from _members(field.dataType, (*field_path, field.name))


def _member_expr(field_path: tuple[str, ...]) -> str:
    return ".".join(["_item", *map(identifier, field_path)])


def _check_name_collisions(names: list[str], object_type: str) -> None:
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ValueError(f"Several {object_type} would be named {duplicates}")
