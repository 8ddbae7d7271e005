"""Reports on raw event documents."""

from pyspark.sql import DataFrame

from feedwright.functions.json import merge_json_types
from feedwright.functions.numbers import uniform
from feedwright.functions.sql import literal, named_columns
from feedwright.functions.text import typed
from feedwright.operators.documents import extract_paths
from feedwright.operators.json_shape import extract_top_level_fields
from feedwright.operators.ordering import top_per_group
from feedwright.operators.sketches import find_frequent_values
from feedwright.plans.events.parsing import parse_events, tag_rows


def first_per_id(docs: DataFrame) -> DataFrame:
    """Return the first document received per event id, with counts of its ``copies`` and distinct ``variants``.

    Documents are compared by SHA-256 digest, so the raw text is never shuffled.
    """
    output_columns = ("doc_id", "received_at", "event", "user_name", "user_tier")
    sortable_struct = (
        f"struct(struct(received_at, doc_id) AS arrival, {', '.join(output_columns)})"
    )
    return (
        parse_events(docs)
        .filter("id IS NOT NULL")
        .groupBy("id", *named_columns(digest="unhex(sha2(doc, 256))"))
        .agg(*named_columns(first=f"min({sortable_struct})", copies="count(*)"))
        .groupBy("id")
        .agg(
            *named_columns(
                first="min(first)", copies="sum(copies)", variants="count(*)"
            )
        )
        .select(
            "id", *(f"first.{name}" for name in output_columns), "copies", "variants"
        )
    )


def summarize_daily_activity(docs: DataFrame) -> DataFrame:
    """Count events, distinct users and late arrivals by event date and source."""
    paths = {
        "stamp": "metadata.timestamp",
        "source": "metadata.source",
        "user_name": "user.name",
    }
    return (
        extract_paths(docs, "doc", paths, readable_column="readable")
        .filter("readable")
        .selectExpr("left(stamp, 10) AS day_text", "source", "user_name", "received_at")
        .selectExpr("*", f"{typed('day_text', 'date')} AS event_day")
        .groupBy("event_day", "source")
        .agg(
            *named_columns(
                event_count="count(*)",
                user_count="count(DISTINCT user_name)",
                late_count="count_if(CAST(received_at AS DATE) > event_day)",
            )
        )
    )


def tags_by_tier(docs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags by document count in each user tier, with their distinct user counts."""
    counts = (
        parse_events(docs)
        .selectExpr("user_tier", "user_name", "explode(array_distinct(tags)) AS tag")
        .filter("tag IS NOT NULL")
        .groupBy("user_tier", "tag")
        .agg(
            *named_columns(doc_count="count(*)", user_count="count(DISTINCT user_name)")
        )
    )
    ranked = top_per_group(counts, ["user_tier"], "doc_count DESC, tag", limit)
    return ranked.select("user_tier", "position", "tag", "doc_count", "user_count")


def frequent_tags(docs: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find all tags with relative frequency of at least ``min_support`` and none below half that, in fixed memory."""
    tags = tag_rows(docs.select("doc")).filter("tag IS NOT NULL")
    return find_frequent_values(tags, "tag", 0.75 * min_support).toDF(
        "tag", "count_est", "total_tags"
    )


def sampled_fields(docs: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Infer top-level field types from a random sample and estimate each field's document count in the full feed.

    Documents are sampled by a hash of ``doc_id`` before parsing, which is the expensive step.
    """
    sampled = docs.filter(f"{uniform('doc_id', seed)} < {literal(fraction)}")
    estimate = f"CAST(round(count(*) / {literal(fraction)}) AS BIGINT)"
    return (
        extract_top_level_fields(sampled, "doc")
        .filter("field IS NOT NULL")
        .groupBy("field")
        .agg(*named_columns(data_type=merge_json_types("kind"), docs_est=estimate))
    )
