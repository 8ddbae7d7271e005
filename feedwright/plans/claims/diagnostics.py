"""Data quality reports for claim feeds and their senders. Each report takes a DataFrame of raw lines."""

from pyspark.sql import DataFrame

from feedwright.functions.sql import case_when, literal, named_columns, once
from feedwright.functions.text import is_full_match, trimmed
from feedwright.operators.column_order import (
    BINDING_COLUMN,
    MatchCriteria,
    audit_column_order,
)
from feedwright.operators.delimited import FIELD_COUNT
from feedwright.operators.delimited_shape import infer_layout
from feedwright.operators.headers import (
    POSITIONS_COLUMN,
    assign_header_positions,
    find_headers,
)
from feedwright.operators.joins import lookup_join
from feedwright.operators.ordering import running_total, sample_per_group
from feedwright.operators.quality import quality_counts
from feedwright.plans.claims import feed
from feedwright.sources.text import find_header, is_header
from feedwright.workspace import checkpoint, materialize

MAX_PATTERN_CHARS = 60
PARSE_REASONS = {
    FIELD_COUNT: "FIELD_COUNT",
    "patient_id": "BAD_PATIENT_ID",
    "amount": "BAD_AMOUNT",
}
# Optional trailer record at the end of a file, holding the sender's count of claim lines.
TRAILER_PATTERN = r"TRAILER[|;][0-9]{1,18}"


def file_quality(lines: DataFrame) -> DataFrame:
    """Count valid lines, parse failures and rule failures per file, including header-only files."""
    is_data = f"NOT {is_header(find_header(lines, feed.HEADER_PREFIX))}"
    validated = feed.validate(lines).selectExpr(
        "file_name", f"{is_data} AS is_data", feed.ERROR_COLUMN
    )
    return (
        validated.groupBy("file_name")
        .agg(
            *named_columns(
                total_records="count_if(is_data)",
                valid_records=f"count_if(is_data AND {feed.ERROR_COLUMN} IS NULL)",
                parse_failures=f"count_if(is_data AND {feed.IS_PARSE_FAILURE})",
                rule_failures=f"count_if(is_data AND NOT {feed.IS_PARSE_FAILURE})",
            )
        )
        .selectExpr(
            "*",
            "try_divide(parse_failures + rule_failures, total_records) AS error_rate",
        )
    )


def detect_quality_alerts(
    lines: DataFrame, rate_factor: float = 2.0, z_threshold: float = 4.0
) -> DataFrame:
    """Detect broken exports by comparing each file's error rate with that of its sender's other files.

    Senders vary too much for a global threshold. ``alert`` is set when the rate exceeds ``rate_factor``
    times the baseline and its z-score exceeds ``z_threshold``, which limits false positives on small files.
    """
    file_stats = checkpoint(
        quality_counts(
            feed.validate(feed.data_lines(lines)),
            feed.ERROR_COLUMN,
            ["sender_id", "file_name"],
        )
    )
    sender_stats = file_stats.groupBy("sender_id").agg(
        *named_columns(all_lines="sum(total_records)", all_errors="sum(error_records)")
    )
    # Additive smoothing keeps the baseline above zero for a sender with no errors.
    baseline_rate = (
        "(all_errors - error_records + 0.5D) / (all_lines - total_records + 1)"
    )
    z_score = "(error_rate - usual_rate) / sqrt(usual_rate * (1 - usual_rate) / total_records)"
    alert = f"error_rate > {literal(rate_factor)} * usual_rate AND {z_score} > {literal(z_threshold)}"
    return (
        lookup_join(file_stats, sender_stats, "sender_id")
        .selectExpr(
            "sender_id",
            "file_name",
            "total_records",
            "error_records / total_records AS error_rate",
            f"IF(all_lines > total_records, {baseline_rate}, NULL) AS usual_rate",
        )
        .selectExpr("*", f"coalesce({alert}, FALSE) AS alert")
    )


def control_totals(lines: DataFrame) -> DataFrame:
    """Reconcile each file's claim line count with its trailer, since row-level rules cannot detect lost lines.

    Headers (case-insensitive) and trailers are not counted. Concatenated files have several trailers, which are summed.
    """
    trailer_total = f"IF({is_full_match('line', TRAILER_PATTERN)}, CAST(substring(line, {len('TRAILER|') + 1}) AS BIGINT), NULL)"
    is_header_line = f"line RLIKE {literal(rf'\A(?i:{feed.HEADER_PREFIX})')}"
    status = case_when(
        [
            ("stated_lines IS NULL", "'no_trailer'"),
            ("claim_lines < stated_lines", "'short'"),
            ("claim_lines > stated_lines", "'long'"),
        ],
        otherwise="'agrees'",
    )
    return (
        lines.selectExpr(
            "file_name", f"{trailer_total} AS stated", f"{is_header_line} AS is_heading"
        )
        .groupBy("file_name")
        .agg(
            *named_columns(
                claim_lines="count_if(stated IS NULL AND NOT is_heading)",
                stated_lines="try_sum(stated)",
            )
        )
        .selectExpr("*", f"{status} AS status")
    )


def summarize_errors(lines: DataFrame) -> DataFrame:
    """Summarize rejections by sender and reason, with counts, an example and the share of the sender's lines."""
    reasons = case_when(
        (
            (f"fault = {literal(fault)}", f"array('{reason}')")
            for fault, reason in PARSE_REASONS.items()
        ),
        otherwise=f"split({feed.ERROR_COLUMN}, ',')",
    )
    # Keep valid lines under a null reason so the same pass also yields each sender's total.
    reason_counts = (
        feed.validate(feed.data_lines(lines), fault_column="fault")
        .selectExpr(
            "sender_id",
            "file_name",
            "line_id",
            f"posexplode_outer({reasons}) AS (nth, reason)",
        )
        .groupBy("sender_id", "reason")
        .agg(
            *named_columns(
                line_count="count(*)",
                file_count="count(DISTINCT file_name)",
                example_line_id="min(line_id)",
                lines_once="count_if(nth IS NULL OR nth = 0)",
            )
        )
    )
    share = "line_count / sum(lines_once) OVER (PARTITION BY sender_id) AS share"
    return (
        reason_counts.selectExpr("*", share)
        .filter("reason IS NOT NULL")
        .drop("lines_once")
    )


def failure_patterns(lines: DataFrame) -> DataFrame:
    """Group unparseable lines by pattern, masking runs of letters as ``a`` and runs of digits as ``9``."""
    masked_line = (
        "regexp_replace(regexp_replace(line, '[A-Za-z]+', 'a'), '[0-9]+', '9')"
    )
    return (
        feed.parse(feed.data_lines(lines))
        .filter(f"{feed.ERROR_COLUMN} IS NOT NULL")
        .groupBy(*named_columns(shape=f"left({masked_line}, {MAX_PATTERN_CHARS})"))
        .agg(
            *named_columns(
                line_count="count(*)",
                sender_count="count(DISTINCT sender_id)",
                example_line_id="min(line_id)",
            )
        )
    )


def review_sample(lines: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of rejected lines per error class for manual review."""
    error_class = (
        f"IF({feed.IS_PARSE_FAILURE}, '{feed.PARSE_FAILURE}', {feed.ERROR_COLUMN})"
    )
    rejected = (
        feed.validate(feed.data_lines(lines))
        .filter(f"{feed.ERROR_COLUMN} IS NOT NULL")
        .selectExpr(f"{error_class} AS error_class", "line_id", "line")
    )
    sampled = sample_per_group(rejected, "error_class", "line_id", size, seed)
    return sampled.select("error_class", "slot", "population", "line_id", "line")


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each field as a string: blank and distinct counts, lengths and the most frequent value."""
    field_names = feed.LAYOUT.names
    value_counts = (
        feed.data_lines(lines)
        .selectExpr(f"{once(feed.LAYOUT.split('line'))} AS parts")
        .filter(f"size(parts) >= {len(field_names)}")
        .selectExpr(f"posexplode(slice(parts, 1, {len(field_names)})) AS (place, raw)")
        .groupBy("place", *named_columns(value=trimmed("raw")))
        .agg(*named_columns(uses="count(*)"))
    )
    # Add a zero-count row per field so every field appears even when the feed is empty.
    zero_counts = lines.sparkSession.range(
        len(field_names), numPartitions=1
    ).selectExpr("CAST(id AS INT)", "''", "0L")
    non_blank_filter = "FILTER (WHERE value != '')"
    return (
        value_counts.union(zero_counts)
        .groupBy("place")
        .agg(
            *named_columns(
                blank_count="sum(IF(value = '', uses, 0))",
                filled_count="sum(IF(value = '', 0, uses))",
                distinct_count=f"count(*) {non_blank_filter}",
                min_chars=f"min(length(value)) {non_blank_filter}",
                max_chars=f"max(length(value)) {non_blank_filter}",
                top_value=f"min_by(value, struct(-uses, value)) {non_blank_filter}",
                top_count="max(IF(value = '', 0, uses))",
            )
        )
        .selectExpr(
            f"get(array({', '.join(map(literal, field_names))}), place) AS field",
            "* EXCEPT (place)",
        )
    )


def infer_feed_layout(lines: DataFrame) -> DataFrame:
    """Infer the delimiter, fields and types from the data, for comparison with ``feed.LAYOUT``."""
    return infer_layout(lines, find_header(lines, feed.HEADER_PREFIX)).fields


def summarize_header_layouts(lines: DataFrame) -> DataFrame:
    """Summarize each sender's layouts to show whether a header-based load is needed and which fields it drops.

    A layout is the ``positions`` of the six fields plus the header's ``ignored_fields`` (null when no
    header applies). Each is reported with its file count, line count and count of invalid lines.
    """
    validated = feed.validate_by_header(lines, order=("line_no", "line_id"))
    section_counts = validated.groupBy(
        "sender_id", "file_name", "header_line_id", POSITIONS_COLUMN
    ).agg(*named_columns(lines="count(*)", errors=f"count({feed.ERROR_COLUMN})"))
    headers = find_headers(lines, feed.LAYOUT).selectExpr(
        "file_name", "line_id AS header_line_id", "ignored"
    )
    layout_columns = named_columns(
        positions=f"array_join({POSITIONS_COLUMN}, ',')",
        ignored_fields="array_join(ignored, '|')",
    )
    return (
        section_counts.join(headers, ["file_name", "header_line_id"], "left")
        .groupBy("sender_id", *layout_columns)
        .agg(
            *named_columns(
                file_count="count(DISTINCT file_name)",
                line_count="sum(lines)",
                error_count="sum(errors)",
            )
        )
    )


def audit_column_orders(lines: DataFrame) -> DataFrame:
    """Check that the values under each header, and before a file's first header, match the expected column order.

    See ``column_order.audit_column_order`` for the output columns. Arrays are returned as comma-separated strings.
    """
    section_keys = ("file_name", "header_line_no", "header_line_id")
    with_positions = assign_header_positions(
        lines, feed.LAYOUT, order=("line_no", "line_id")
    )
    array_join_exprs = (
        f"array_join({name}, ',') AS {name}"
        for name in ("declared", "misfits", POSITIONS_COLUMN)
    )
    audit = audit_column_order(
        with_positions, feed.LAYOUT, section_keys, MatchCriteria(feed.FIELD_PATTERNS)
    )
    return audit.selectExpr(
        *section_keys[:2], "line_count", "witnesses", *array_join_exprs, BINDING_COLUMN
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file line for line, and return each with its original.

    An order-independent checksum per file finds candidate duplicates without shuffling the lines. Only
    the candidates are numbered, matched by an order-sensitive digest, and compared line by line.
    """
    checksum = "concat_ws(':', count(*), sum(CAST(xxhash64(line) AS DECIMAL(38))))"
    files = checkpoint(lines.groupBy("file_name").agg(*named_columns(digest=checksum)))
    duplicate_digests = checkpoint(files.groupBy("digest").count().filter("count > 1"))
    candidates = checkpoint(
        lookup_join(files, duplicate_digests, "digest")
        .filter("count IS NOT NULL")
        .select("file_name", "count")
    )
    candidate_lines = lookup_join(lines, candidates, "file_name").filter(
        "count IS NOT NULL"
    )
    numbered = running_total(candidate_lines, "file_name", ["line_no", "line_id"])
    numbered = materialize(
        numbered.select("file_name", "arrived_at", "running", "line")
    )

    digest_matches = checkpoint(_match_files_by_digest(numbered))
    originals = numbered.selectExpr(
        "file_name AS original_file", "running", "line AS original_line"
    )
    line_pairs = lookup_join(numbered, digest_matches, "file_name").join(
        originals, ["original_file", "running"]
    )
    return (
        line_pairs.groupBy("file_name", "original_file")
        .agg(
            *named_columns(
                line_count="count(*)", is_equal="bool_and(line <=> original_line)"
            )
        )
        .filter("is_equal")
        .drop("is_equal")
    )


def _match_files_by_digest(numbered: DataFrame) -> DataFrame:
    """Match each duplicate file to the earliest ``original_file`` with the same 192-bit digest of numbered lines."""
    hashes = ", ".join(f"bit_xor(xxhash64({salt}, running, line))" for salt in range(3))
    files = numbered.groupBy("file_name").agg(
        *named_columns(
            digest=f"concat_ws(':', count(*), {hashes})", at="min(arrived_at)"
        )
    )
    files = checkpoint(files)
    originals = files.groupBy("digest").agg(
        *named_columns(original_file="min_by(file_name, struct(at, file_name))")
    )
    file_pairs = lookup_join(files, originals, "digest").select(
        "file_name", "original_file"
    )
    return file_pairs.filter("file_name != original_file")
