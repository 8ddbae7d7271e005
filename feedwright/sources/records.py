"""Convert RDDs of Python records to typed DataFrames.

These functions provide a migration path from RDD code: they accept tuples, ``Row`` objects, named tuples,
dictionaries or dataclass instances, and convert them on the executors that hold them.
"""

import dataclasses
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from feedwright.schemas import Schema, as_struct
from feedwright.sources import python_types
from feedwright.sources.python_types import SchemaViolation, Shape


def from_records(spark: SparkSession, records: RDD, schema: Schema) -> DataFrame:
    """Create a DataFrame with an explicit schema; the job fails on the first record that violates it.

    Tuples, lists, rows and named tuples bind by position, dictionaries and objects by name, at any
    depth. Missing dictionary keys become null and extra keys are dropped. Values are never coerced: unlike
    Spark's own schema verification, this rejects numbers in string fields and booleans in numeric fields.
    """
    struct = as_struct(schema)
    return spark.createDataFrame(
        records.map(python_types.make_binder(struct)), struct, verifySchema=False
    )


def from_records_audited(
    spark: SparkSession,
    records: RDD,
    schema: Schema,
    error_column: str = "_error",
    raw_column: str = "_record",
) -> DataFrame:
    """Like ``from_records``, but a record that violates the schema becomes a row of nulls.

    That row has the error message in ``error_column`` and the record's ``repr`` in ``raw_column``.
    """
    struct = as_struct(schema)
    bind = python_types.make_binder(struct)
    nulls = (None,) * len(struct)

    def convert(record: object) -> tuple:
        try:
            return *bind(record), None, None
        except SchemaViolation as violation:
            return *nulls, str(violation), repr(record)

    audit_fields = [
        StructField(name, StringType()) for name in (error_column, raw_column)
    ]
    return spark.createDataFrame(
        records.map(convert),
        StructType([*struct.toNullable(), *audit_fields]),
        verifySchema=False,
    )


def from_records_like(spark: SparkSession, records: RDD, table: str) -> DataFrame:
    """Create a DataFrame with the schema of a catalog table, without reading the table's rows."""
    return from_records(spark, records, spark.table(table).schema)


def from_positions(
    spark: SparkSession, records: RDD, positions: Mapping[str, int], schema: Schema
) -> DataFrame:
    """Create a DataFrame from wide positional records, selecting each field by its zero-based index."""
    struct = as_struct(schema)
    indices = [positions[name] for name in struct.names]
    return from_records(
        spark, records.map(lambda record: [record[i] for i in indices]), struct
    )


def from_objects(spark: SparkSession, records: RDD, record_class: type) -> DataFrame:
    """Create a DataFrame from dataclass or named tuple instances, using the class's type annotations as the schema."""
    return from_records(spark, records, python_types.annotated_type(record_class))


def from_untyped_records(
    spark: SparkSession,
    records: RDD,
    names: Sequence[str] | None = None,
    sampling_ratio: float | None = None,
) -> DataFrame:
    """Create a DataFrame with an inferred schema, at the cost of an extra pass over the records."""
    return from_records(spark, records, infer_schema(records, names, sampling_ratio))


def infer_schema(
    records: RDD,
    names: Sequence[str] | None = None,
    sampling_ratio: float | None = None,
) -> StructType:
    """Infer a schema from all records or a sample, independent of record order.

    ``names`` sets the column names for positional records. Each partition emits a single merged shape.
    A column with only nulls or with conflicting types is an error.
    """
    if sampling_ratio is not None:
        records = records.sample(False, sampling_ratio, seed=0)
    shape = records.mapPartitions(_infer_partition_shape).treeAggregate(
        None, python_types.merge_shapes, python_types.merge_shapes
    )
    if shape is None:
        raise SchemaViolation("record", "no values to infer a schema from")
    struct = python_types.shape_to_spark_type(shape)
    if not isinstance(struct, StructType):
        raise SchemaViolation(
            "record", f"expected records of fields, got {struct.simpleString()}"
        )
    if names is None:
        return struct
    if len(names) != len(struct):
        raise SchemaViolation("record", f"{len(names)} names for {len(struct)} values")
    return StructType(
        [StructField(name, field.dataType) for name, field in zip(names, struct)]
    )


def _infer_partition_shape(records: Iterable[object]) -> Iterator[Shape]:
    merged = None
    for record in records:
        if isinstance(record, list):
            record = tuple(record)
        shape = python_types.shape_of(
            record, dict_as_record=not dataclasses.is_dataclass(record)
        )
        if shape != merged:
            merged = python_types.merge_shapes(merged, shape)
    yield merged
