"""The event schema and functions for parsing the ``doc`` column."""

from pyspark.sql import DataFrame

from feedwright.functions.sql import case_when, identifier, literal, once
from feedwright.operators.documents import extract_paths, parse_json
from feedwright.operators.reshape import explode_array, flatten_struct

# The event schema, the JSON paths of the envelope fields, and the event name used for error rows.
EVENT_SCHEMA = "id BIGINT, event STRING, user STRUCT<name: STRING, tier: STRING>, tags ARRAY<STRING>"
ENVELOPE_PATHS = {
    "id": "$.id",
    "timestamp": "$.metadata.timestamp",
    "source": "$.metadata.source",
    "action": "$.payload.action",
}
ERROR_EVENT = "_PARSE_ERROR"
ERROR = "_error"


def parse_events(docs: DataFrame) -> DataFrame:
    """Add ``id``, ``event``, ``user_name``, ``user_tier`` and ``tags``. Values that fail to parse become null."""
    events_df = flatten_struct(parse_json(docs, "doc", EVENT_SCHEMA), "parsed")
    return flatten_struct(events_df, "user", prefix="user_")


def flatten_audited(docs: DataFrame) -> DataFrame:
    """Replace ``doc`` with flattened columns and a ``tag_count``, or emit an error row with the reason.

    A document is invalid if it cannot be parsed, if ``id`` or ``user`` has the wrong type, or if
    ``tags`` is present but not an array. Missing fields are allowed.
    """
    # Parse tags as VARIANT to distinguish a missing field, JSON null and non-array values.
    schema = EVENT_SCHEMA.replace("ARRAY<STRING>", "VARIANT")
    tag_count_expr = "IF(parsed.tags IS NULL, 0, array_size(try_cast(parsed.tags AS ARRAY<VARIANT>)))"
    has_invalid_id = "parsed.id IS NULL AND from_json(doc, 'id STRING').id IS NOT NULL"
    error_expr = case_when(
        [
            ("NOT _readable", "'Not a well-formed JSON object'"),
            (
                f"NOT _conforms AND {has_invalid_id}",
                "'id is not a 64-bit whole number'",
            ),
            ("NOT _conforms", "'user is not an object'"),
            ("_tag_count IS NULL", "'tags is not an array'"),
        ]
    )
    return (
        parse_json(
            docs,
            "doc",
            schema,
            readable_column="_readable",
            conforms_column="_conforms",
        )
        .selectExpr("*", f"{tag_count_expr} AS _tag_count")
        .selectExpr("*", f"{once(error_expr)} AS {ERROR}")
        .selectExpr(
            *(identifier(name) for name in docs.columns if name != "doc"),
            f"IF({ERROR} IS NULL, parsed.id, NULL) AS id",
            f"IF({ERROR} IS NULL, parsed.event, {literal(ERROR_EVENT)}) AS event",
            f"IF({ERROR} IS NULL, parsed.user.name, NULL) AS user_name",
            f"IF({ERROR} IS NULL, parsed.user.tier, NULL) AS user_tier",
            f"IF({ERROR} IS NULL, _tag_count, 0L) AS tag_count",
            f"{ERROR} IS NOT NULL AS is_error",
            ERROR,
        )
    )


def extract_envelope(docs: DataFrame) -> DataFrame:
    """Replace ``doc`` with the values at ``ENVELOPE_PATHS``, as strings."""
    return extract_paths(docs, "doc", ENVELOPE_PATHS).drop("doc")


def tag_rows(docs: DataFrame) -> DataFrame:
    """Replace ``doc`` with its ``id`` and explode its tags into rows, keeping nulls and duplicates."""
    parsed_df = flatten_struct(
        parse_json(docs, "doc", "id BIGINT, tags ARRAY<STRING>"), "parsed"
    )
    return explode_array(parsed_df.drop("doc"), "tags", "tag")
