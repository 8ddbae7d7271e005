"""Validate positional records, stored as JSON arrays, against a schema without type coercion.

``"44"`` and ``44.0`` are not integers, ``52000`` is not a double and ``1`` is not a boolean.
Dates and timestamps are strings formatted as ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from feedwright.functions import text
from feedwright.functions.json import to_json_type, json_type_of
from feedwright.functions.sql import case_when, identifier, literal, named_columns, once
from feedwright.operators.joins import lookup_join
from feedwright.schemas import Schema, as_struct

WHOLE_RECORD = "record"


def parse_positional_records(df: DataFrame, column: str, schema: Schema) -> DataFrame:
    """Replace ``column`` with the schema's fields and a ``violations`` array, which is empty for valid records.

    Each violation has a ``field`` and a ``problem``: ``required``, ``type``, ``range`` or ``format``
    at the field level, and ``unreadable`` or ``arity`` at the record level.
    """
    fields = list(enumerate(as_struct(schema)))
    # Spark's parser ignores text after the first value. To detect it, wrap the record in an outer array and
    # require a sentinel as the second element. The sentinel is the record's own hash, so it cannot be forged.
    sentinel = f"sha1({identifier(column)})"
    wrapped = f"""try_cast(try_parse_json('[' || {identifier(column)} || ',"' || {sentinel} || '"]') AS ARRAY<VARIANT>)"""
    is_fully_parsed = (
        f"size(_wrapped) = 2 AND try_cast(get(_wrapped, 1) AS STRING) = {sentinel}"
    )
    items = f"IF({is_fully_parsed}, try_cast(get(_wrapped, 0) AS ARRAY<VARIANT>), NULL)"
    field_violations = ", ".join(
        _violation_array_expr(field.name, _field_problem_expr(i, field))
        for i, field in fields
    )
    unreadable, arity = (
        _violation_array_expr(WHOLE_RECORD, f"'{name}'")
        for name in ("unreadable", "arity")
    )
    violations = case_when(
        [("_items IS NULL", unreadable), (f"size(_items) != {len(fields)}", arity)],
        f"concat({field_violations})",
    )
    passthrough = [identifier(name) for name in df.columns if name != column]
    return (
        df.selectExpr("*", f"{wrapped} AS _wrapped")
        .selectExpr("*", f"{once(items)} AS _items")
        .selectExpr(
            "*",
            *(f"{json_type_of(f'get(_items, {i})')} AS _kind{i}" for i, _ in fields),
        )
        .selectExpr("*", *(f"{_value(i, field)} AS _value{i}" for i, field in fields))
        .selectExpr(
            *passthrough,
            *(f"_value{i} AS {identifier(field.name)}" for i, field in fields),
            f"{once(violations)} AS violations",
        )
    )


def list_violations(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per violation found by ``parse_positional_records``, with the record's ``keys``."""
    return parsed_df.selectExpr(*map(identifier, keys), "inline(violations)")


def refused_loads(parsed_df: DataFrame, load_key: str, record_key: str) -> DataFrame:
    """Return one row per load that has violations, with its ``bad_records`` count and first violation."""
    first_violation = f"min_by(struct({identifier(record_key)}, violations[0] AS fault), {identifier(record_key)})"
    return (
        parsed_df.filter("size(violations) > 0")
        .groupBy(load_key)
        .agg(*named_columns(bad_records="count(*)", first=first_violation))
        .selectExpr(
            identifier(load_key),
            "bad_records",
            f"first.{identifier(record_key)}",
            "first.fault.*",
        )
    )


def exclude_rejected_loads(
    df: DataFrame, rejected_loads: DataFrame, load_key: str
) -> DataFrame:
    """Drop rows whose ``load_key`` is in ``rejected_loads``, which must have one row per load."""
    rejection_flags = rejected_loads.selectExpr(
        identifier(load_key), "TRUE AS _refused"
    )
    return (
        lookup_join(df, rejection_flags, load_key, match_nulls=True)
        .filter("_refused IS NULL")
        .drop("_refused")
    )


def _value(i: int, field: StructField) -> str:
    type_name = field.dataType.simpleString()
    json_type = to_json_type(field.dataType)
    if type_name != "string" and type_name not in text.TYPE_PATTERNS:
        raise ValueError(f"{field.name}: a positional record cannot hold {type_name}")
    if json_type == "string" and type_name != "string":
        value = text.typed(f"CAST(get(_items, {i}) AS STRING)", type_name)
    else:
        value = f"try_cast(get(_items, {i}) AS {type_name})"
    return f"IF(_kind{i} = '{json_type}', {value}, NULL)"


def _field_problem_expr(i: int, field: StructField) -> str:
    json_type = to_json_type(field.dataType)
    return case_when(
        [
            (f"_kind{i} IS NULL", "NULL" if field.nullable else "'required'"),
            (f"_kind{i} != '{json_type}'", "'type'"),
            (f"_value{i} IS NULL", "'format'" if json_type == "string" else "'range'"),
        ]
    )


def _violation_array_expr(field: str, problem: str) -> str:
    """Build an array expression containing the field's violation, or an empty array if ``problem`` is null."""
    violation = f"named_struct('field', {literal(field)}, 'problem', {problem})"
    return f"IF({problem} IS NULL, array(), array({violation}))"
