"""Copy-on-write replace, upsert and compaction for file-based catalog tables.

Overwriting in place deletes the old files before the new ones are complete. Instead, new rows are
written to a new directory under ``_revisions``, and only then is the table or partition location
updated in the catalog. An interrupted job leaves every partition either fully old or fully new, and
is safe to rerun. Nothing is deleted: ``list_superseded_files`` returns the files a retention job may
remove. These tables support one writer at a time and must be read by name, not by path.
"""

import itertools
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DateType, IntegralType, StructType

from feedwright.functions.sql import (
    case_when,
    identifier,
    is_in,
    literal,
    named_columns,
)
from feedwright.operators.joins import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    null_safe_join_condition,
    size_in_bytes,
)
from feedwright.operators.ordering import get_latest_per_key
from feedwright.schemas import compare_schemas
from feedwright.sinks.tables import (
    NULL_PARTITION,
    create_empty_table,
    describe,
    get_partition_values,
)
from feedwright.workspace import checkpoint, list_matching_paths

TARGET_FILE_BYTES = 128 * 2**20

_FORMATS = ("parquet", "orc")
_REVISIONS_DIR = "/_revisions/"
_CATALOG_THREADS = 8


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace the contents of an unpartitioned table with ``df``, which may be derived from that table."""
    target = _Table.describe(df.sparkSession, table)
    if target.partition:
        raise ValueError(f"{table} is partitioned; use replace_partitions")
    target.switch_to(df)


def create_or_replace(df: DataFrame, table: str) -> None:
    """Like ``replace_rows``, but first create the table as Parquet if it does not exist."""
    create_empty_table(df, table)
    replace_rows(df, table)


def replace_partitions(df: DataFrame, table: str, partition_filter: str) -> None:
    """Replace the partitions matching the SQL predicate ``partition_filter`` with the rows of ``df``.

    Matching partitions with no rows in ``df`` become empty. Rows that do not match the filter are ignored.
    """
    target = _Table.describe(df.sparkSession, table, partitioned=True)
    target.switch_to(
        df.filter(partition_filter).hint("rebalance", target.partition),
        partition_filter,
    )


def upsert(
    changes_df: DataFrame,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    outcome_column: str | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> None:
    """Upsert rows into a table with one row per key, using null-safe key matching.

    For each key, the row with the greatest ``order_by`` values is kept, and incoming rows win ties, so
    repeating an upsert changes no values. Columns found only in ``changes_df`` can be used for ordering;
    they are null for existing rows and are not written. ``outcome_column`` is set to
    ``inserted``, ``updated`` or ``kept`` in every row written.

    In a partitioned table a key must determine its partition, and only the partitions with changes
    are rewritten. If the changed keys are small enough to broadcast, only the rows with those keys are
    shuffled by key; otherwise all rows are shuffled once. ``changes_df`` is read several times, so
    materialize it first.
    """
    spark = changes_df.sparkSession
    target = _Table.describe(spark, table)
    target_df = spark.table(table).drop(*filter(None, [outcome_column]))
    if missing_columns := compare_schemas(target_df.schema, changes_df.schema).missing:
        raise ValueError(f"The changes lack the columns {missing_columns} of {table}")
    if target.partition:
        target_df = target_df.filter(
            is_in(
                identifier(target.partition),
                get_partition_values(changes_df, target.partition),
            )
        )

    candidate_df = target_df
    unmatched_df = target_df.limit(0)
    changed_keys = changes_df.select(*map(identifier, keys))
    if size_in_bytes(changed_keys) <= max_broadcast_bytes:
        broadcast_keys = broadcast(changed_keys.distinct()).alias("changes")
        candidate_df, unmatched_df = (
            target_df.alias("stored").join(
                broadcast_keys, null_safe_join_condition("stored", "changes", keys), how
            )
            for how in ("semi", "anti")
        )
    combined_df = changes_df.selectExpr("*", "TRUE AS _is_change").unionByName(
        candidate_df.selectExpr("*", "FALSE AS _is_change"), allowMissingColumns=True
    )
    merged_df = get_latest_per_key(
        combined_df, keys, [*order_by, "_is_change"], _is_new="bool_and(_is_change)"
    )
    merged_df = merged_df.unionByName(unmatched_df, allowMissingColumns=True)
    if outcome_column:
        outcome = case_when(
            [("_is_new", "'inserted'"), ("_is_change", "'updated'")], "'kept'"
        )
        merged_df = merged_df.withColumn(outcome_column, expr(outcome))
    merged_df = merged_df.select(*map(identifier, target.schema.names))
    target.switch_to(
        merged_df.hint("rebalance", target.partition) if target.partition else merged_df
    )


def compact(
    spark: SparkSession,
    table: str,
    partition_filter: str = "TRUE",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each partition matching ``partition_filter`` that has more files than its size requires.

    Returns every matching partition with its ``files`` and ``bytes`` before compaction. Each
    output file is written by its own task, so a large partition is compacted in parallel.
    """
    target = _Table.describe(spark, table, partitioned=True)
    partition_column = identifier(target.partition)
    file_stats = checkpoint(
        count_files(spark.table(table).filter(partition_filter), target.partition)
    )
    target_files_expr = f"greatest(ceil(bytes / {int(target_file_bytes)}), 1)"
    plan = (
        file_stats.filter(f"files > {target_files_expr}")
        .selectExpr(partition_column, target_files_expr)
        .collect()
    )
    if not plan:
        return file_stats

    partition_values, file_counts = zip(*plan)
    *task_offsets, task_count = itertools.accumulate(file_counts, initial=0)
    task_ranges = spark.createDataFrame(
        list(zip(partition_values, file_counts, task_offsets)),
        f"{partition_column} {target.schema[target.partition].dataType.simpleString()}, _files INT, _first_task INT",
    )
    # Rows are numbered in file order, so the round-robin assignment is deterministic across task retries.
    numbered_df = (
        spark.table(table)
        .filter(is_in(partition_column, partition_values))
        .selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    repartitioned_df = lookup_join(
        numbered_df, task_ranges, target.partition, match_nulls=True
    ).repartitionById(task_count, expr("CAST(_first_task + pmod(_row, _files) AS INT)"))
    target.switch_to(repartitioned_df.drop("_row", "_files", "_first_task"))
    return file_stats


def count_files(df: DataFrame, partition_column: str) -> DataFrame:
    """Count the data ``files`` and their total ``bytes`` per partition of a table scan. Reads no data columns."""
    files = df.select(
        identifier(partition_column), "_metadata.file_path", "_metadata.file_size"
    )
    totals = named_columns(files="count(*)", bytes="sum(file_size)")
    return files.distinct().groupBy(identifier(partition_column)).agg(*totals)


def list_superseded_files(spark: SparkSession, table: str) -> list[str]:
    """List the data files in a table's directory that the table no longer references.

    This includes the files of any revision still being written, so delete only old ones.
    """
    target = _Table.describe(spark, table)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = set(reader.load(target.home).inputFiles())
    with suppress(AnalysisException):
        files.update(reader.load(f"{target.home}{_REVISIONS_DIR}*").inputFiles())
    return sorted(files - set(spark.table(table).inputFiles()))


def get_partition_column(spark: SparkSession, table: str) -> str | None:
    """Return the table's partition column, if any. Raise ``ValueError`` if the table does not support revisions."""
    return _Table.describe(spark, table).partition


def get_base_location(metadata: dict) -> str:
    """Return a table's original location, before any revision, from its catalog metadata."""
    return metadata["location"].partition(_REVISIONS_DIR)[0]


@dataclass(frozen=True)
class _Table:
    """A table's catalog metadata. ``home`` is its base location, before any revision."""

    spark: SparkSession
    name: str
    schema: StructType
    file_format: str
    home: str
    partition: str | None

    @classmethod
    def describe(
        cls, spark: SparkSession, name: str, partitioned: bool = False
    ) -> "_Table":
        metadata = describe(spark, name)
        schema = spark.table(name).schema
        partition_columns = metadata.get("partition_columns", [])
        file_format = metadata.get("provider", "").lower()
        if file_format not in _FORMATS or "bucket_columns" in metadata:
            raise ValueError(
                f"{name} must be an unbucketed Parquet or ORC table to be revised"
            )
        if partitioned and not partition_columns:
            raise ValueError(f"{name} is not partitioned")
        partition_types = [schema[column].dataType for column in partition_columns]
        if len(partition_types) > 1 or not all(
            isinstance(dtype, (DateType, IntegralType)) for dtype in partition_types
        ):
            raise ValueError(
                f"{name} may be partitioned by at most one date or integer column"
            )
        return cls(
            spark,
            name,
            schema,
            file_format,
            get_base_location(metadata),
            partition_columns[0] if partition_columns else None,
        )

    def switch_to(self, df: DataFrame, partition_filter: str = "FALSE") -> None:
        """Write ``df`` as a new revision, then point the table or the written partitions at it.

        Existing partitions that match ``partition_filter`` but have no rows in ``df`` become empty.
        """
        changes = compare_schemas(self.schema, df.schema)
        if changes.new or not changes.compatible:
            raise ValueError(f"The new rows do not fit {self.name}: {changes}")
        revision_dir = f"{self.home}{_REVISIONS_DIR}{uuid.uuid4().hex}"
        df = df.select(*map(identifier, self.schema.names))
        df.write.save(
            revision_dir,
            self.file_format,
            partitionBy=self.partition,
            maxRecordsPerFile=0,
        )
        if not self.partition:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {literal(revision_dir)}"
            )
            return

        written = {
            name.rpartition("=")[2]
            for name in list_matching_paths(self.spark, revision_dir, "*=*")
        }
        existing = self._partitions(partition_filter)
        emptied = {
            value for value, matches_filter in existing.items() if matches_filter
        } - written
        for value in emptied:
            df.drop(self.partition).limit(0).write.save(
                f"{revision_dir}/{self.partition}={value}", self.file_format
            )

        def build_partition_ddl(value: str) -> str:
            spec = f"{identifier(self.partition)} = {literal(None if value == NULL_PARTITION else value)}"
            location = literal(f"{revision_dir}/{self.partition}={value}")
            if value in existing:
                return f"ALTER TABLE {self.name} PARTITION ({spec}) SET LOCATION {location}"
            return f"ALTER TABLE {self.name} ADD PARTITION ({spec}) LOCATION {location}"

        with ThreadPoolExecutor(_CATALOG_THREADS) as pool:
            list(
                pool.map(
                    self.spark.sql, map(build_partition_ddl, sorted(written | emptied))
                )
            )
        self.spark.catalog.refreshTable(self.name)

    def _partitions(self, partition_filter: str) -> dict[str, bool]:
        """Map each partition value, as it appears in the directory name, to whether it matches ``partition_filter``."""
        partition_type = self.schema[self.partition].dataType.simpleString()
        return dict(
            self.spark.sql(f"SHOW PARTITIONS {self.name}")
            .selectExpr("substring_index(partition, '=', -1) AS _text")
            .selectExpr(
                "_text",
                f"try_cast(_text AS {partition_type}) AS {identifier(self.partition)}",
            )
            .selectExpr("_text", partition_filter)
            .collect()
        )
