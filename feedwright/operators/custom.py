"""Run user-defined Python functions as job steps, for logic that native Spark expressions do not support.

Rows are transferred to Python in Arrow batches. Batch and group functions receive Arrow data unless they opt
in to pandas, which cannot distinguish null from NaN and supports only the years 1677 to 2262.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, pandas_udf, udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from feedwright.functions.sql import identifier
from feedwright.operators.delimited import MAX_MESSAGE_CHARS
from feedwright.operators.joins import lookup_join
from feedwright.schemas import Schema, as_struct
from feedwright.sources.python_types import make_binder
from feedwright.workspace import checkpoint


@dataclass(frozen=True)
class LargeGroupFallback:
    """Fallback for groups larger than ``max_rows``: a native Spark ``transform`` applied to all their rows."""

    max_rows: int
    transform: Callable[[DataFrame], DataFrame]


def map_values(
    df: DataFrame,
    column: str,
    function: Callable,
    result_type: DataType | str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` by applying ``function`` to each value of ``column``, including nulls."""
    return df.withColumn(
        output_column, udf(function, result_type, useArrow=True)(identifier(column))
    )


def map_series(
    df: DataFrame,
    column: str,
    function: Callable[[pd.Series], pd.Series],
    result_type: DataType | str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` by applying ``function``, which maps a pandas Series to one of equal length."""

    def apply(values: pd.Series) -> pd.Series:
        return function(values)

    return df.withColumn(
        output_column, pandas_udf(apply, result_type)(identifier(column))
    )


def map_batches(
    df: DataFrame, function: Callable, schema: Schema, pandas: bool = False
) -> DataFrame:
    """Transform each batch of rows with ``function``, which may return any number of rows."""

    def apply(batches: Iterator) -> Iterator:
        return map(function, batches)

    return df.mapInPandas(apply, schema) if pandas else df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable,
    schema: Schema,
    pandas: bool = False,
    in_batches: bool = False,
    large_groups: LargeGroupFallback | None = None,
) -> DataFrame:
    """Group by ``key`` and transform each group with ``function``. Null keys form their own group.

    ``function`` receives the entire group, regardless of size. With ``in_batches`` it receives an iterator over
    the group's batches and yields batches, so the group need not fit in memory. Either way, each group runs in
    a single task; for skewed data, pass ``large_groups`` to distribute oversized groups across tasks.
    """
    if in_batches and pandas:

        def group_udf(group: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return function(group)

    elif in_batches:

        def group_udf(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return function(group)

    else:

        def group_udf(group):
            return function(group)

    def apply(input_df: DataFrame) -> DataFrame:
        groups = input_df.groupBy(identifier(key))
        return (groups.applyInPandas if pandas else groups.applyInArrow)(
            group_udf, schema
        )

    if large_groups is None:
        return apply(df)
    group_sizes_df = df.groupBy(identifier(key)).agg(expr("count(*) AS _group_rows"))
    hot_keys_df = checkpoint(
        group_sizes_df.where(f"_group_rows > {int(large_groups.max_rows)}")
    )
    if hot_keys_df.isEmpty():
        return apply(df)
    joined_df = lookup_join(df, hot_keys_df, key, match_nulls=True)
    regular_df, oversized_df = (
        joined_df.where(f"_group_rows IS {null_check}").drop("_group_rows")
        for null_check in ("NULL", "NOT NULL")
    )
    return apply(regular_df).unionByName(large_groups.transform(oversized_df))


def map_records(
    df: DataFrame,
    column: str,
    parser: Callable[[object], object],
    schema: Schema,
    error_column: str = "_parse_error",
) -> DataFrame:
    """Parse each value of ``column`` with ``parser`` and replace the column with the parsed record's fields.

    If the parser raises, or returns a record that does not match ``schema``, the row gets null
    fields and a message in ``error_column`` without failing the job. Supports streaming DataFrames.
    """
    record_schema = as_struct(schema)
    bind = make_binder(record_schema)
    result_schema = StructType(
        [
            StructField("record", record_schema.toNullable()),
            StructField("error", StringType()),
        ]
    )
    arrow_type = to_arrow_type(result_schema)

    def try_apply(function: Callable, value: object) -> dict:
        try:
            return {"record": function(value)}
        except Exception as exc:
            message = str(exc) or type(exc).__name__
            return {"error": message[:MAX_MESSAGE_CHARS].encode(errors="replace")}

    def validate_for_arrow(record: tuple) -> tuple:
        pa.scalar(record, arrow_type.field("record").type)
        return record

    def parse(values: pa.Array) -> pa.Array:
        results = [
            try_apply(lambda value: bind(parser(value)), value)
            for value in values.to_pylist()
        ]
        try:
            return pa.array(results, arrow_type)
        except (ValueError, OverflowError):
            # A value has the right Python type but cannot be converted to Arrow, such as an unpaired surrogate.
            results = [
                try_apply(validate_for_arrow, r["record"]) if "record" in r else r
                for r in results
            ]
            return pa.array(results, arrow_type)

    passthrough_columns = [identifier(name) for name in df.columns if name != column]
    # Mark the UDF non-deterministic so Catalyst does not re-evaluate it for each downstream filter.
    parsed_df = df.withColumn(
        "_result",
        arrow_udf(parse, result_schema).asNondeterministic()(identifier(column)),
    )
    return parsed_df.selectExpr(
        *passthrough_columns,
        "_result.record.*",
        f"_result.error AS {identifier(error_column)}",
    )
