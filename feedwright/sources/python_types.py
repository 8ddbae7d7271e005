"""Map Python values to Spark types: per-record validation and type inference for ``sources.records``."""

import dataclasses
import datetime
import decimal
import functools
import types
import typing
from collections.abc import Callable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_SPARK_TYPES = {
    str: StringType(),
    bool: BooleanType(),
    int: LongType(),
    float: DoubleType(),
    bytes: BinaryType(),
    bytearray: BinaryType(),
    decimal.Decimal: DecimalType(38, 18),
    datetime.date: DateType(),
    datetime.datetime: TimestampType(),
    datetime.timedelta: DayTimeIntervalType(),
}
_PYTHON_TYPES = {
    (StringType, CharType, VarcharType): (str,),
    BooleanType: (bool,),
    IntegralType: (int,),
    (FloatType, DoubleType): (float,),
    BinaryType: (bytes, bytearray),
    DecimalType: (decimal.Decimal,),
    DateType: (datetime.date,),
    (TimestampType, TimestampNTZType): (datetime.datetime,),
    DayTimeIntervalType: (datetime.timedelta,),
}
_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}

# A value's inferred type: None if unknown, a scalar class, or a container kind with its child shapes.
Shape = None | type | tuple[str, dict[str, "Shape"]]
Binder = Callable[[object], object]


class SchemaViolation(ValueError):
    """Raised when a record does not match its schema. The arguments are the field path and the error message."""

    def __str__(self) -> str:
        return ": ".join(self.args)


def make_binder(
    data_type: DataType, nullable: bool = False, path: str = "record"
) -> Binder:
    """Build a function that validates a value against ``data_type`` and converts it to the form Spark expects."""
    match data_type:
        case StructType():
            convert = _make_struct_binder(data_type, path)
        case ArrayType():
            bind_element = make_binder(
                data_type.elementType, data_type.containsNull, f"{path}[]"
            )

            def convert(value):
                return [
                    bind_element(item)
                    for item in _require_type(value, (list, tuple), path)
                ]

        case MapType():
            bind_key = make_binder(data_type.keyType, False, f"{path} key")
            bind_value = make_binder(
                data_type.valueType, data_type.valueContainsNull, f"{path} value"
            )

            def convert(value):
                return {
                    bind_key(k): bind_value(v)
                    for k, v in _require_type(value, (Mapping,), path).items()
                }

        case _:
            convert = _make_scalar_binder(data_type, path)

    def bind(value):
        if value is not None:
            return convert(value)
        if not nullable:
            raise SchemaViolation(path, "a value is required")
        return None

    return bind


def _make_struct_binder(struct: StructType, path: str) -> Binder:
    names = struct.names
    field_binders = [
        make_binder(field.dataType, field.nullable, f"{path}.{field.name}")
        for field in struct
    ]

    def convert(record):
        if isinstance(record, (tuple, list)):
            if len(record) != len(names):
                raise SchemaViolation(
                    path, f"expected {len(names)} values, got {len(record)}"
                )
            values = record
        elif isinstance(record, Mapping):
            values = map(record.get, names)
        elif all(hasattr(record, name) for name in names):
            values = (getattr(record, name) for name in names)
        else:
            raise SchemaViolation(
                path, f"a {type(record).__name__} lacks the fields {names}"
            )
        return tuple([bind(value) for bind, value in zip(field_binders, values)])

    return convert


def _make_scalar_binder(data_type: DataType, path: str) -> Binder:
    accepted_types = next(
        (
            py_types
            for spark_types, py_types in _PYTHON_TYPES.items()
            if isinstance(data_type, spark_types)
        ),
        (),
    )
    if not accepted_types:
        raise TypeError(
            f"{path}: records cannot hold values of type {data_type.simpleString()}"
        )
    int_bound = 2 ** (_BITS[type(data_type)] - 1) if type(data_type) in _BITS else None

    def convert(value):
        # In Python, bool subclasses int and datetime subclasses date, but they are distinct Spark types.
        if type(value) not in accepted_types:
            _require_type(
                value,
                () if type(value) in _SPARK_TYPES else accepted_types,
                path,
                accepted_types,
            )
            value = _to_builtin_value(value)
        if int_bound is not None and not -int_bound <= value < int_bound:
            raise SchemaViolation(
                path, f"{value} is out of range for {data_type.simpleString()}"
            )
        return value

    return convert


def _to_builtin_value(value: object) -> object:
    """Convert a subclass instance, such as a NumPy float, to a built-in value that the JVM can deserialize."""
    for base, to_builtin in (
        (str, str.__str__),
        (int, int.__index__),
        (float, float.__float__),
    ):
        if isinstance(value, base):
            return to_builtin(value)
    return value


def _require_type(
    value: object, accepted_types: tuple[type, ...], path: str, display_types=None
) -> object:
    if not isinstance(value, accepted_types):
        expected_name = (display_types or accepted_types)[0].__name__
        raise SchemaViolation(
            path, f"expected {expected_name}, got {type(value).__name__}"
        )
    return value


def shape_of(value: object, dict_as_record: bool = False) -> Shape:
    """Infer the shape of a value. A dictionary is treated as a map unless it is the top-level record."""
    if type(value) in _SPARK_TYPES or value is None:
        return None if value is None else type(value)
    if isinstance(value, tuple):
        names = getattr(value, "_fields", None) or getattr(value, "__fields__", None)
        fields = zip(names or (f"_{i}" for i in range(1, len(value) + 1)), value)
        return "positional", {
            name: shape_of(field_value) for name, field_value in fields
        }
    if isinstance(value, list):
        return "array", {"element": _infer_common_shape(value)}
    if dataclasses.is_dataclass(value):
        names = (field.name for field in dataclasses.fields(value))
        return "positional", {name: shape_of(getattr(value, name)) for name in names}
    if isinstance(value, Mapping) and dict_as_record:
        return "keyed", {
            name: shape_of(field_value) for name, field_value in value.items()
        }
    if isinstance(value, Mapping):
        return "map", {
            "key": _infer_common_shape(value),
            "value": _infer_common_shape(value.values()),
        }
    return next(
        (base for base in type(value).__mro__ if base in _SPARK_TYPES), type(value)
    )


def _infer_common_shape(values) -> Shape:
    return functools.reduce(merge_shapes, map(shape_of, values), None)


def merge_shapes(left: Shape, right: Shape, path: str = "record") -> Shape:
    """Merge two shapes. Nulls are compatible with any type; conflicting types raise ``SchemaViolation``."""
    if left is None or right is None or left == right:
        return left or right
    if not (
        isinstance(left, tuple) and isinstance(right, tuple) and left[0] == right[0]
    ):
        type_names = sorted(
            s[0] if isinstance(s, tuple) else s.__name__ for s in (left, right)
        )
        raise SchemaViolation(
            path, f"holds both {type_names[0]} and {type_names[1]} values"
        )
    (kind, left_fields), (_, right_fields) = left, right
    if kind == "positional" and list(left_fields) != list(right_fields):
        raise SchemaViolation(
            path, f"holds both the fields {list(left_fields)} and {list(right_fields)}"
        )
    return kind, {
        name: merge_shapes(
            left_fields.get(name), right_fields.get(name), f"{path}.{name}"
        )
        for name in left_fields | right_fields
    }


def shape_to_spark_type(shape: Shape, path: str = "record") -> DataType:
    """Convert a shape to a Spark type that is nullable at every level."""
    if shape is None:
        raise SchemaViolation(path, "has no value to infer a type from")
    if not isinstance(shape, tuple):
        return annotated_type(shape)
    kind, child_shapes = shape
    child_types = {
        name: shape_to_spark_type(child, f"{path}.{name}")
        for name, child in child_shapes.items()
    }
    if kind == "array":
        return ArrayType(child_types["element"])
    if kind == "map":
        return MapType(child_types["key"], child_types["value"])
    names = sorted(child_types) if kind == "keyed" else child_types
    return StructType([StructField(name, child_types[name]) for name in names])


def annotated_type(annotation: object) -> DataType:
    """Convert a type annotation to a Spark type that is nullable at every level."""
    origin = typing.get_origin(annotation)
    type_args = [arg for arg in typing.get_args(annotation) if arg is not type(None)]
    if origin in (typing.Union, types.UnionType) and len(type_args) == 1:
        return annotated_type(type_args[0])
    if origin is list:
        return ArrayType(annotated_type(type_args[0]))
    if origin is dict:
        return MapType(*map(annotated_type, type_args))
    if annotation in _SPARK_TYPES:
        return _SPARK_TYPES[annotation]
    if dataclasses.is_dataclass(annotation):
        names = [field.name for field in dataclasses.fields(annotation)]
    else:
        names = getattr(annotation, "_fields", ())
    hints = typing.get_type_hints(annotation) if names else {}
    if not hints:
        raise TypeError(f"No Spark type for {annotation!r}")
    return StructType(
        [StructField(name, annotated_type(hints[name])) for name in names]
    )
