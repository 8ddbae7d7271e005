"""Conform a DataFrame to a declared schema or to the schema of its target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, DataType, StringType, StructField

from feedwright.functions import text
from feedwright.functions.sql import case_when, identifier, literal, once
from feedwright.schemas import Schema, as_struct


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    error_column: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the columns in ``keep``, followed by the schema's columns, matched by exact name.

    Missing columns are filled with null, and extra columns are dropped. Casts must be lossless:
    a string must parse in full, and ``1.5`` is not a valid integer.

    With ``error_column``, invalid values become null and that column lists the row's validation errors,
    such as ``id:required,amount:unfit``. Without it, the first invalid row fails the job.
    """
    fields = as_struct(schema).fields
    source_types = {column.name: column.dataType for column in df.schema}
    source_exprs, cast_exprs, error_exprs = [], [], []
    for i, field in enumerate(fields):
        source_type = source_types.get(field.name, field.dataType)
        source_exprs.append(
            f"{_given(field, source_type, field.name in source_types)} AS _given{i}"
        )
        cast_exprs.append(
            f"{_lossless_cast_expr(f'_given{i}', source_type, field)} AS _value{i}"
        )
        required_error = "NULL" if field.nullable else literal(f"{field.name}:required")
        error_exprs.append(
            case_when(
                [
                    (f"_given{i} IS NULL", required_error),
                    (f"_value{i} IS NULL", literal(f"{field.name}:unfit")),
                ]
            )
        )

    error_list_expr = f"concat_ws(',', {', '.join(error_exprs)})"
    validated_df = (
        df.selectExpr("*", *source_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", f"{once(error_list_expr)} AS _faults")
    )
    columns = [
        *map(identifier, keep),
        *(f"_value{i} AS {identifier(field.name)}" for i, field in enumerate(fields)),
    ]
    if error_column:
        return validated_df.selectExpr(
            *columns, f"{text.empty_to_null('_faults')} AS {identifier(error_column)}"
        )
    return validated_df.filter(
        "IF(_faults = '', TRUE, raise_error('A row does not fit: ' || _faults))"
    ).selectExpr(*columns)


def _given(field: StructField, source_type: DataType, is_present: bool) -> str:
    """Build SQL for a field's source value. Blank strings become null unless the target type is string."""
    if not is_present:
        return f"CAST(NULL AS {field.dataType.simpleString()})"
    if isinstance(source_type, StringType) and not isinstance(
        field.dataType, StringType
    ):
        return text.empty_to_null(text.trimmed(identifier(field.name)))
    return identifier(field.name)


def _lossless_cast_expr(value: str, source_type: DataType, field: StructField) -> str:
    source_ddl = source_type.simpleString()
    target_ddl = field.dataType.simpleString()
    if source_ddl == target_ddl:
        return value
    if isinstance(source_type, StringType) and target_ddl in text.TYPE_PATTERNS:
        return text.typed(value, target_ddl)
    if isinstance(source_type, StringType) or not all(
        isinstance(t, AtomicType) for t in (source_type, field.dataType)
    ):
        raise TypeError(
            f"{field.name}: cannot convert {source_ddl} to {target_ddl} without risk of loss"
        )
    cast_expr = f"try_cast({value} AS {target_ddl})"
    return f"IF(try_cast({cast_expr} AS {source_ddl}) = {value}, {cast_expr}, NULL)"
