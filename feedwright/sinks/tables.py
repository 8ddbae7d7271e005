"""Append to catalog tables, creating each table on first write."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from feedwright.functions.sql import identifier, is_in, literal
from feedwright.schemas import compare_schemas
from feedwright.workspace import cached, list_matching_paths

# Placeholder for a null partition value in the catalog and in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_KEY_RANGES = 64


def suffixed_table_name(table: str, suffix: str) -> str:
    """Return ``<table>_<suffix>``, handling backtick-quoted names."""
    return f"{table[:-1]}_{suffix}`" if table.endswith("`") else f"{table}_{suffix}"


def error_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected from ``table``."""
    return suffixed_table_name(table, "errors")


def describe(spark: SparkSession, table: str) -> dict:
    """Refresh a table and return its catalog metadata, such as ``provider`` and ``location``."""
    spark.catalog.refreshTable(table)
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def append(
    df: DataFrame,
    table: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
    sparse: bool = False,
) -> None:
    """Append rows, matching columns by name.

    For a partitioned table the rows are first rebalanced: Spark coalesces small partitions and splits
    skewed ones, producing fewer, evenly sized files. Set ``sparse`` to also rebalance when the rows
    are only a small fraction of the scanned input.
    """
    if partition_by or sparse:
        df = df.hint("rebalance", *partition_by)
    append_preserving_layout(df, table, table_format, partition_by)


def append_preserving_layout(
    df: DataFrame,
    table: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Like ``append``, but without rebalancing, for rows that are already partitioned and sorted for writing."""
    # Create the table separately: an interrupted create-and-write would leave a directory that blocks a rerun.
    create_empty_table(df, table, partition_by, table_format)
    df.write.format(table_format).mode("append").partitionBy(*partition_by).saveAsTable(
        table
    )


def append_missing(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_column: str | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Idempotently append to a Parquet table the rows whose non-null ``keys`` it does not yet contain.

    The table itself is the record of what was loaded. If a date or integer ``partition_column`` is given,
    a key must determine its partition, because only the partitions being written are checked. Files are
    sorted by ``sort_by`` and the keys, so that ``read_candidate_rows`` can skip most of them.
    """
    spark = df.sparkSession
    partition_by = [partition_column] if partition_column else []
    create_empty_table(df, table, partition_by)
    with cached(df):
        if partition_column:
            _register_partitions(
                spark,
                table,
                partition_column,
                get_partition_values(df, partition_column),
            )
        spark.catalog.refreshTable(table)
        # Narrowing the existing keys with a semi join lets Spark broadcast a small load, whereas an
        # anti join alone would shuffle every existing key.
        existing_keys = (
            read_candidate_rows(df, table, keys, partition_column)
            .select(*keys)
            .join(df.select(*keys), list(keys), "semi")
        )
        new_df = df.join(existing_keys, list(keys), "anti").hint(
            "rebalance", *partition_by
        )
        sort_columns = map(identifier, [*partition_by, *sort_by, *keys])
        append_preserving_layout(
            new_df.sortWithinPartitions(*sort_columns), table, partition_by=partition_by
        )


def read_candidate_rows(
    df: DataFrame, table: str, keys: Sequence[str], partition_column: str | None = None
) -> DataFrame:
    """Read the rows of ``table`` that may share a key with ``df``, using Parquet statistics for data skipping.

    The scan is limited to the partitions in ``df`` and to its min/max range of the last key column, grouped
    by the partition and other key columns. Leading grouping columns are dropped until at most ``MAX_KEY_RANGES``
    ranges remain. Range filtering applies only if every key is an integer, date or string.
    """
    target_df = df.sparkSession.table(table)
    last_key = identifier(keys[-1])
    prefix_columns = [*filter(None, [partition_column]), *keys[:-1]]
    if partition_column:
        target_df = target_df.filter(
            is_in(
                identifier(partition_column), get_partition_values(df, partition_column)
            )
        )
    if not all(
        isinstance(df.schema[key].dataType, (IntegralType, DateType, StringType))
        for key in keys
    ):
        return target_df
    for group_by in (
        prefix_columns[start:] for start in range(len(prefix_columns) + 1)
    ):
        bounds_df = (
            df.filter(f"{last_key} IS NOT NULL")
            .groupBy(*map(identifier, group_by))
            .agg(F.min(last_key), F.max(last_key))
        )
        if len(key_ranges := bounds_df.take(MAX_KEY_RANGES + 1)) <= MAX_KEY_RANGES:
            break
    range_filters = []
    for *group_values, low, high in key_ranges:
        group_filters = [
            is_in(identifier(name), [value])
            for name, value in zip(group_by, group_values)
        ]
        range_filters.append(
            " AND ".join(
                [
                    *group_filters,
                    f"{last_key} >= {literal(low)}",
                    f"{last_key} <= {literal(high)}",
                ]
            )
        )
    return target_df.filter(" OR ".join(range_filters) or "FALSE")


def create_empty_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> None:
    """Create a table with the schema of a batch or streaming DataFrame, if it does not exist."""
    columns_ddl = df.schema.toNullable().toDDL()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
        if partition_by
        else ""
    )
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING {table_format} {partition_clause}"
    )


def add_missing_columns(df: DataFrame, table: str) -> list[str]:
    """Add any new columns in ``df`` to the table, creating it if needed, and return their names.

    The new columns are null in existing rows. Raises ``ValueError`` if a table column is missing from ``df``
    or has a different type.
    """
    create_empty_table(df, table)
    changes = compare_schemas(df.sparkSession.table(table).schema, df.schema)
    if not changes.compatible:
        raise ValueError(
            f"{table} can only gain columns, but {[*changes.missing, *changes.retyped]} would change"
        )
    if new_columns := list(changes.new):
        columns_ddl = (
            df.select(*map(identifier, new_columns)).schema.toNullable().toDDL()
        )
        df.sparkSession.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns_ddl})")
    return new_columns


def get_partition_values(df: DataFrame, partition_column: str) -> list:
    """Return the distinct values of a partition column. With one per partition, they are safe to collect."""
    return [
        row[0] for row in df.select(identifier(partition_column)).distinct().collect()
    ]


def read_with_errors(spark: SparkSession, table: str) -> DataFrame:
    """Union a table with its error table, if any, adding a ``target`` column to distinguish them."""
    valid_df = spark.table(table).selectExpr("'valid' AS target", "*")
    if not spark.catalog.tableExists(error_table_name(table)):
        return valid_df
    return valid_df.unionByName(
        spark.table(error_table_name(table)).selectExpr("'errors' AS target", "*")
    )


def register_written_partitions(
    spark: SparkSession, table: str, partition_column: str
) -> None:
    """Register the partitions written by an interrupted append, so that their rows can be read and deleted."""
    partition_dirs = list_matching_paths(
        spark, describe(spark, table)["location"], f"{partition_column}=*"
    )
    values = [partition_dir.partition("=")[2] for partition_dir in partition_dirs]
    _register_partitions(
        spark,
        table,
        partition_column,
        [None if value == NULL_PARTITION else value for value in values],
    )


def _register_partitions(
    spark: SparkSession, table: str, partition_column: str, values: list
) -> None:
    """Register missing partitions in the catalog before writing to them.

    Spark registers them only after the write, so files from an interrupted write would stay invisible until
    the next write duplicated their rows. Existing partitions are skipped, as their location may have changed.
    """
    existing_values = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    new_values = [
        value
        for value in values
        if (NULL_PARTITION if value is None else str(value)) not in existing_values
    ]
    if new_values:
        specs = " ".join(
            f"PARTITION ({identifier(partition_column)} = {literal(value)})"
            for value in new_values
        )
        spark.sql(f"ALTER TABLE {table} ADD {specs}")
