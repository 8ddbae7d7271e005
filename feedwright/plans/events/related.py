"""Normalize nested events into flat, joinable tables: a parent table for events and a child table per array."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import identifier, named_columns
from feedwright.operators.documents import parse_json
from feedwright.operators.quality import write_split
from feedwright.operators.relations import join_relations, split_relations
from feedwright.plans.events.parsing import EVENT_SCHEMA
from feedwright.schemas import Schema, column_names
from feedwright.sinks.edits import ReplacementCounts, delete_matching, replace_matching
from feedwright.sinks.tables import (
    append,
    append_missing,
    error_table_name,
    suffixed_table_name,
    add_missing_columns,
)
from feedwright.workspace import Workspace, materialize, temporary_workspaces

EVENT_WITH_GOODS_SCHEMA = (
    f"{EVENT_SCHEMA}, payload STRUCT<goods: ARRAY<STRUCT<sku: STRING, qty: BIGINT>>>"
)


def load_related_tables(
    docs: DataFrame, table: str, schema: Schema = EVENT_WITH_GOODS_SCHEMA
) -> dict[str, str]:
    """Append documents with a unique ``doc_id`` to ``table``, and each array in ``schema`` to ``<table>_<path>``.

    See ``split_relations`` for the table layout. On a type mismatch, a value becomes null and an array yields no
    rows. Malformed documents are written unchanged to ``<table>_errors``. Returns a mapping from each array's
    dotted path to its child table name.

    Documents are parsed once into a columnar staging copy, from which each table reads its own fields. Rows whose
    keys already exist are skipped, so the load is idempotent and safe to retry. Child tables are written before
    their parent, so a stored event always has all its child rows. Previously erased documents are skipped.
    """
    parsed = _parse(_exclude_erased(docs, table), schema)
    child_tables = get_child_table_names(docs, table, schema)
    with temporary_workspaces():
        valid, malformed = write_split(
            parsed, "unreadable", Workspace(docs.sparkSession).path("parsed")
        )
        _append_idempotent(
            malformed.select("doc_id", "unreadable.doc"),
            error_table_name(table),
            ("doc_id",),
            sparse=True,
        )
        for relation in reversed(split_relations(valid, "parsed", ["doc_id"])):
            _append_idempotent(
                relation.rows,
                child_tables[".".join(relation.path)] if relation.path else table,
                relation.keys,
            )
    return child_tables


def reload_events(
    docs: DataFrame, table: str, schema: Schema = EVENT_WITH_GOODS_SCHEMA
) -> dict[str, ReplacementCounts]:
    """Upsert documents by ``doc_id``, which must be unique, and return the change counts for each table.

    Use this to apply corrections or to backfill after extending ``schema``: new columns are added to the tables,
    and each new array gets a child table. Rows for removed array elements are deleted. Documents that now parse
    are removed from the error table, and those that no longer parse are moved to it. New ids are inserted, and
    null or erased ids are skipped.

    Only tables with changed rows are rewritten, child tables first. The reload is not atomic across tables: an
    interruption leaves events partially updated until it is rerun.
    """
    docs, child_tables = _exclude_erased(docs, table), get_child_table_names(
        docs, table, schema
    )
    with temporary_workspaces():
        split = write_split(
            _parse(docs, schema),
            "unreadable",
            Workspace(docs.sparkSession).path("parsed"),
        )
        ids = split.valid.union(split.errors).select("doc_id")
        if (
            duplicate := ids.dropna()
            .groupBy("doc_id")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"There are {duplicate[1]} documents for the id {duplicate[0]}"
            )
        relations = reversed(split_relations(split.valid, "parsed", ["doc_id"]))
        rows_by_table = {
            child_tables.get(".".join(relation.path), table): relation.rows
            for relation in relations
        }
        rows_by_table[error_table_name(table)] = split.errors.select(
            "doc_id", "unreadable.doc"
        )
        for name, rows in rows_by_table.items():
            add_missing_columns(rows, name)
        return {
            name: replace_matching(ids, rows, name)
            for name, rows in rows_by_table.items()
        }


def get_child_table_names(
    docs: DataFrame, table: str, schema: Schema = EVENT_WITH_GOODS_SCHEMA
) -> dict[str, str]:
    """Map the dotted path of each array in ``schema`` to its child table name, without reading any data."""
    relations = split_relations(_parse(docs, schema), "parsed", ["doc_id"])[1:]
    suffixes = column_names(
        [relation.name for relation in relations], taken=["errors", "erased"]
    )
    return {
        ".".join(relation.path): suffixed_table_name(table, suffixes[relation.name])
        for relation in relations
    }


def rebuild_events(
    spark: SparkSession, table: str, schema: Schema = EVENT_WITH_GOODS_SCHEMA
) -> DataFrame:
    """Rebuild the nested ``event`` for each ``doc_id`` from the current table contents. See ``join_relations``."""
    table_names = {"": table, **_resolve_child_tables(spark, table, schema)}
    return join_relations(
        {path: spark.table(name) for path, name in table_names.items()},
        schema,
        ["doc_id"],
        "event",
    )


def find_duplicate_events(
    spark: SparkSession,
    table: str,
    schema: Schema = EVENT_WITH_GOODS_SCHEMA,
    id_field: str = "id",
) -> DataFrame:
    """Return the ``doc_id`` of each event identical to one with a lower ``doc_id``, including its child rows.

    Events with a null ``id_field`` are never treated as duplicates. Events are compared by SHA-256 digest and
    reduced to the minimum ``doc_id`` per digest, so a heavily duplicated event does not become a hot key.
    """
    events = rebuild_events(spark, table, schema).filter(
        f"event.{identifier(id_field)} IS NOT NULL"
    )
    digests = materialize(
        events.selectExpr("doc_id", "unhex(sha2(to_json(event), 256)) AS digest")
    )
    first_occurrences = digests.groupBy("digest").agg(
        *named_columns(doc_id="min(doc_id)")
    )
    return digests.join(first_occurrences, "doc_id", "anti").select("doc_id")


def erase_events(
    ids: DataFrame, table: str, schema: Schema = EVENT_WITH_GOODS_SCHEMA
) -> dict[str, int]:
    """Delete each ``doc_id`` in ``ids`` from the parent, child and error tables; return delete counts per table.

    The ids are first recorded as tombstones in ``<table>_erased``, so later loads cannot reinsert them and the next
    erasure completes an interrupted one. Parent rows are deleted first, so a stored event always has all its child
    rows. Every affected table is rewritten, so batch erasure requests. Do not run this concurrently with a load.
    """
    spark = ids.sparkSession
    tombstone_table = suffixed_table_name(table, "erased")
    _append_idempotent(
        ids.selectExpr("BIGINT(doc_id) AS doc_id").dropna().distinct(),
        tombstone_table,
        ("doc_id",),
        sparse=True,
    )
    tables = [
        table,
        *_resolve_child_tables(spark, table, schema).values(),
        error_table_name(table),
    ]
    return {
        name: delete_matching(spark.table(tombstone_table), name)
        for name in filter(spark.catalog.tableExists, tables)
    }


def read_event_tables(
    spark: SparkSession, table: str, child_tables: dict[str, str]
) -> DataFrame:
    """Union the four tables loaded with the default schema, labeling each row's table in a ``target`` column."""
    events = spark.table(table).selectExpr(
        "'events' AS target", "doc_id", "INT(NULL) AS position", "* EXCEPT (doc_id)"
    )
    rows_by_target = {
        "tags": spark.table(child_tables["tags"]).withColumnRenamed("value", "tag"),
        "goods": spark.table(child_tables["payload.goods"]),
        "errors": spark.table(error_table_name(table)),
    }
    for target, rows in rows_by_target.items():
        events = events.unionByName(
            rows.selectExpr(f"'{target}' AS target", "*"), allowMissingColumns=True
        )
    return events


def _resolve_child_tables(
    spark: SparkSession, table: str, schema: Schema
) -> dict[str, str]:
    return get_child_table_names(
        spark.createDataFrame([], "doc_id BIGINT, doc STRING"), table, schema
    )


def _exclude_erased(docs: DataFrame, table: str) -> DataFrame:
    spark = docs.sparkSession
    tombstone_table = suffixed_table_name(table, "erased")
    if not spark.catalog.tableExists(tombstone_table):
        return docs
    spark.catalog.refreshTable(tombstone_table)
    return docs.join(spark.table(tombstone_table), "doc_id", "anti")


def _parse(docs: DataFrame, schema: Schema) -> DataFrame:
    parsed = parse_json(
        docs.select("doc_id", "doc"), "doc", schema, readable_column="is_readable"
    )
    return parsed.selectExpr(
        "doc_id", "parsed", "IF(is_readable, NULL, struct(doc)) AS unreadable"
    )


def _append_idempotent(
    rows: DataFrame, table: str, keys: tuple[str, ...], sparse: bool = False
) -> None:
    if rows.sparkSession.catalog.tableExists(table):
        # Existing rows are pruned by the range of the last key, and ``doc_id`` prunes best, so put it last.
        append_missing(rows, table, keys[::-1])
    else:
        append(rows, table, sparse=sparse)
