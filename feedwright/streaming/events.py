"""Streaming jobs that parse JSON events into tables and monitor schema drift."""

from functools import partial

from pyspark.sql import DataFrame

from feedwright.functions.sql import case_when, named_columns
from feedwright.operators.drift import baseline_type_expr
from feedwright.operators.json_shape import extract_top_level_fields
from feedwright.operators.ordering import get_latest_per_key
from feedwright.plans.events import parsing, related
from feedwright.schemas import Schema
from feedwright.sinks.tables import error_table_name
from feedwright.streaming.runner import (
    Progress,
    Running,
    append_stream,
    for_each_batch,
    publish_totals,
)


def start_parsing(
    docs: DataFrame, table: str, progress: Progress, table_format: str = "parquet"
) -> Running:
    """Append one typed row per document, exactly once; a malformed document produces a row of nulls."""
    return append_stream(
        parsing.parse_events(docs).drop("doc"), table, progress, table_format
    )


def start_related_load(
    docs: DataFrame,
    table: str,
    progress: Progress,
    schema: Schema = related.EVENT_WITH_GOODS_SCHEMA,
) -> Running:
    """Maintain a parent table and one child table per array, deduplicating documents by ``doc_id``.

    One query writes all the tables, so each document is read and parsed once. See ``related.load_related_tables``.
    """
    load_batch = partial(related.load_related_tables, table=table, schema=schema)
    if not docs.sparkSession.catalog.tableExists(table):
        load_batch(docs.sparkSession.createDataFrame([], docs.schema))
    output_tables = [
        table,
        error_table_name(table),
        *related.get_child_table_names(docs, table, schema).values(),
    ]
    return for_each_batch(
        docs,
        lambda batch_df: load_batch(get_latest_per_key(batch_df, ["doc_id"], ["doc"])),
        output_tables,
        progress,
    )


def start_field_watch(docs: DataFrame, table: str, progress: Progress) -> Running:
    """Track the document count and first and last seen times for each top-level field and type.

    ``status`` compares each pair with the event schema: ``same``, ``retyped`` or ``new``.
    """
    expected_type = baseline_type_expr("field", parsing.EVENT_SCHEMA)
    status_expr = case_when(
        [(f"{expected_type} IS NULL", "'new'"), (f"{expected_type} = kind", "'same'")],
        "'retyped'",
    )
    field_stats_df = (
        extract_top_level_fields(docs, "doc", ["received_at"])
        .filter("kind IS NOT NULL")
        .groupBy("field", "kind")
        .agg(
            *named_columns(
                status=status_expr,
                doc_count="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
    )
    return publish_totals(field_stats_df, table, progress)
