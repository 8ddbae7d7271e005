"""Event jobs that read from a directory of landing tables. Jobs that write data use a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import json_shape
from feedwright.operators.quality import write_split
from feedwright.plans.events import evolution, parsing, related, reports, routing
from feedwright.sources.tables import read_landing
from feedwright.workspace import Workspace


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document into flat columns using the declared event schema."""
    return parsing.parse_events(_read_doc_texts(spark, data_dir)).drop("doc")


def audited_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten documents and count their tags, write valid and error rows separately, and return both."""
    flattened_df = parsing.flatten_audited(_read_doc_texts(spark, data_dir))
    valid_df, errors_df = write_split(
        flattened_df, parsing.ERROR, Workspace(spark).path("events")
    )
    return valid_df.union(errors_df)


def envelope_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's ID, timestamp, source and action as strings."""
    return parsing.extract_envelope(_read_doc_texts(spark, data_dir))


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's tags into one row per tag."""
    return parsing.tag_rows(_read_doc_texts(spark, data_dir))


def leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leaf value of each parseable document, regardless of schema."""
    return json_shape.extract_leaf_values(
        _read_docs(spark, data_dir), "doc", ["doc_id"]
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's missing fields, new fields and type changes against the declared schema."""
    return evolution.detect_daily_drift(_read_docs(spark, data_dir))


def nested_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-over-day schema changes, including nested fields."""
    return evolution.detect_nested_drift(_read_docs(spark, data_dir))


def evolving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily batches with schema evolution and report which were quarantined."""
    table = evolution.EvolvingTable(spark, Workspace(spark).table("events"))
    return table.load(_read_docs(spark, data_dir))


def related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events, tags and goods into normalized tables and read them back with the error rows."""
    table = Workspace(spark).table("events")
    return related.read_event_tables(
        spark,
        table,
        related.load_related_tables(_read_doc_texts(spark, data_dir), table),
    )


def rebuilt_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalized tables and reconstruct each event as JSON in the export format."""
    table = Workspace(spark).table("events")
    related.load_related_tables(_read_doc_texts(spark, data_dir), table)
    document_expr = "to_json(event, map('ignoreNullFields', 'false')) AS document"
    return related.rebuild_events(spark, table).selectExpr("doc_id", document_expr)


def tables_without_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalized tables, delete duplicate events from all of them, and return the remaining rows."""
    table = Workspace(spark).table("events")
    child_tables = related.load_related_tables(_read_doc_texts(spark, data_dir), table)
    related.erase_events(related.find_duplicate_events(spark, table), table)
    return related.read_event_tables(spark, table, child_tables)


def tables_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each event type into a table with its own schema and profile the completeness of each field path."""
    router = routing.EventTypeRouter(spark, Workspace(spark).table("events"))
    router.load(_read_doc_texts(spark, data_dir))
    return router.profile()


def sampled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feed's top-level fields from a 10% random sample of documents."""
    return reports.sampled_fields(_read_docs(spark, data_dir))


def first_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by ID, keeping the earliest, and report whether the duplicates differed."""
    return reports.first_per_id(_read_docs(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct users and late arrivals per day and source."""
    return reports.summarize_daily_activity(_read_docs(spark, data_dir))


def tags_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags for each user tier."""
    return reports.tags_by_tier(_read_docs(spark, data_dir))


def frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that account for at least 1% of all tag occurrences, with approximate counts."""
    return reports.frequent_tags(_read_docs(spark, data_dir))


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "event_docs")


def _read_doc_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_docs(spark, data_dir).select("doc_id", "doc")
