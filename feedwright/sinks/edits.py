"""Row-level delete, replace and update operations for tables supported by ``revisions``.

A first pass reads only the columns needed to find partitions with affected rows. Only those partitions are
rewritten, each as a revision; all others keep their files. An unpartitioned table is rewritten in full, and only if
it has an affected row. Edits are safe to interrupt at any point: a rerun completes the remaining partitions.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, sha2, struct, to_json, unhex

from feedwright.functions.sql import identifier, is_in, named_columns
from feedwright.operators.joins import lookup_join
from feedwright.schemas import compare_schemas
from feedwright.sinks import revisions
from feedwright.workspace import materialize, temporary_workspaces

MAX_PUSHED_KEYS = 1000

_ALL_ROWS_PREDICATE = "TRUE"
# By default, JSON serialization truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ReplacementCounts(NamedTuple):
    """Counts of rows removed and added. A changed row counts as both, and an unchanged row as neither."""

    removed: int
    added: int


def delete_matching(keys_df: DataFrame, table: str) -> int:
    """Delete rows whose key appears in the single-column ``keys_df`` and return the number deleted.

    Keys match exactly, and nulls never match. A small set of string or integer keys is pushed down as a filter
    on file statistics and dictionaries, so most of the table is never decoded.
    """
    _require_columns(keys_df, table)
    with temporary_workspaces():
        flag_matches, candidate_filter = _build_key_matcher(keys_df)
        return _rewrite_affected_rows(
            keys_df.sparkSession,
            table,
            flag_matches,
            stays="_is_affected IS NULL",
            suspects=candidate_filter,
        )


def replace_matching(
    keys_df: DataFrame, source_df: DataFrame, table: str
) -> ReplacementCounts:
    """Replace all rows whose key appears in the single-column ``keys_df`` with the matching rows of ``source_df``.

    Unlike an upsert, a key may have zero or more rows before and after, and they may move between partitions.
    Rows with a null or unlisted key are ignored. Old and new rows are first compared by hash, and only partitions
    that differ are rewritten, each atomically. Repeating a replacement therefore writes nothing.
    """
    spark = keys_df.sparkSession
    partition_column = revisions.get_partition_column(keys_df.sparkSession, table)
    target_df = spark.table(table)
    group_by = [identifier(partition_column)] if partition_column else []
    columns = list(map(identifier, target_df.columns))
    for input_df in (keys_df, source_df):
        _require_columns(input_df, table)
    with temporary_workspaces():
        flag_matches, candidate_filter = _build_key_matcher(keys_df)
        new_df = materialize(
            flag_matches(source_df).filter("_is_affected").select(*columns)
        )
        row_hash = unhex(
            sha2(to_json(struct(*columns), _TIMESTAMP_FORMAT_OPTIONS), 256)
        ).alias("_digest")
        old_hashes = (
            flag_matches(target_df.filter(candidate_filter))
            .filter("_is_affected")
            .select(*group_by, row_hash, lit(-1).alias("_gain"))
        )
        net_counts = (
            old_hashes.union(new_df.select(*group_by, row_hash, lit(1)))
            .groupBy(*group_by, "_digest")
            .agg(*named_columns(_gain="sum(_gain)"))
        )
        totals = named_columns(
            _removed="sum(greatest(-_gain, 0))", _added="sum(greatest(_gain, 0))"
        )
        if (
            changed_partitions := net_counts.groupBy(*group_by)
            .agg(*totals)
            .filter("_removed + _added > 0")
            .collect()
        ):
            partition_filter = _partition_predicate(
                partition_column, changed_partitions
            )
            _store(
                flag_matches(target_df.filter(partition_filter))
                .filter("_is_affected IS NULL")
                .select(*columns)
                .union(new_df),
                table,
                partition_filter,
            )
        return ReplacementCounts(
            sum(row["_removed"] for row in changed_partitions),
            sum(row["_added"] for row in changed_partitions),
        )


def update_from_lookup(lookup: DataFrame, table: str, key: str) -> int:
    """Update every row with the non-key columns of ``lookup``, joined on ``key``. Return the number of rows changed.

    As in a left join, rows with a null or unmatched key get nulls. Duplicate lookup keys raise ``ValueError``.
    """
    _require_columns(lookup, table)
    assignments = {
        name: f"_new.{identifier(name)}" for name in lookup.columns if name != key
    }
    is_outdated = " OR ".join(
        f"{identifier(name)} IS DISTINCT FROM {new_value}"
        for name, new_value in assignments.items()
    )
    columns = {
        name: expr(sql)
        for name, sql in {**assignments, "_is_affected": is_outdated}.items()
    }
    with temporary_workspaces():
        packed = lookup.selectExpr(
            identifier(key),
            f"struct({', '.join(map(identifier, assignments))}) AS _new",
        )
        entries = materialize(packed.filter(f"{identifier(key)} IS NOT NULL"))
        if (
            duplicate := entries.groupBy(identifier(key))
            .agg(expr("count(*) AS _rows"))
            .filter("_rows > 1")
            .first()
        ):
            raise ValueError(f"The lookup has {duplicate[1]} rows for {duplicate[0]}")
        return _rewrite_affected_rows(
            lookup.sparkSession,
            table,
            lambda df: lookup_join(df, entries, key).withColumns(columns),
        )


def _rewrite_affected_rows(
    spark: SparkSession,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    stays: str = "TRUE",
    suspects: str = "TRUE",
) -> int:
    """Rewrite the partitions that contain affected rows and return the affected row count.

    ``transform`` applies the new values and sets ``_is_affected``. Only rows matching the ``stays`` predicate
    are written back. ``suspects`` is a pre-filter that must match every affected row.
    """
    partition_column = revisions.get_partition_column(spark, table)
    target_df = spark.table(table)
    group_by = [identifier(partition_column)] if partition_column else []
    affected_partitions = (
        transform(target_df.filter(suspects))
        .filter("_is_affected")
        .groupBy(*group_by)
        .count()
        .collect()
    )
    if affected_count := sum(row[-1] for row in affected_partitions):
        partition_filter = _partition_predicate(partition_column, affected_partitions)
        _store(
            transform(target_df.filter(partition_filter))
            .filter(stays)
            .select(*map(identifier, target_df.columns)),
            table,
            partition_filter,
        )
    return affected_count


def _build_key_matcher(
    keys_df: DataFrame,
) -> tuple[Callable[[DataFrame], DataFrame], str]:
    """Return a function that sets ``_is_affected`` on rows with a matching key, and a cheap pre-filter they all pass."""
    (key,) = keys_df.columns
    distinct_keys = materialize(keys_df.dropna().distinct()).withColumn(
        "_is_affected", lit(True)
    )
    key_values = [row[0] for row in distinct_keys.take(MAX_PUSHED_KEYS + 1)]
    can_push_down = len(key_values) <= MAX_PUSHED_KEYS and all(
        isinstance(value, (str, int)) for value in key_values
    )
    return partial(lookup_join, lookup=distinct_keys, key=key), (
        is_in(identifier(key), key_values) if can_push_down else "TRUE"
    )


def _partition_predicate(
    partition_column: str | None, affected_partitions: list[Row]
) -> str:
    return (
        is_in(identifier(partition_column), [row[0] for row in affected_partitions])
        if partition_column
        else _ALL_ROWS_PREDICATE
    )


def _store(df: DataFrame, table: str, partition_filter: str) -> None:
    if partition_filter == _ALL_ROWS_PREDICATE:
        revisions.replace_rows(df, table)
    else:
        revisions.replace_partitions(df, table, partition_filter)


def _require_columns(df: DataFrame, table: str) -> None:
    changes = compare_schemas(df.schema, df.sparkSession.table(table).schema)
    if not changes.compatible:
        raise ValueError(
            f"{table} lacks the columns {[*changes.missing, *changes.retyped]} with their given types"
        )
