"""Read text files as one row per line, and detect and drop header lines."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import is_in, literal, named_columns
from feedwright.operators.joins import lookup_join
from feedwright.sources.listing import limit_listing_tasks
from feedwright.workspace import materialize

# Spark reports file names URL-encoded, but leaves a literal "+" unescaped.
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def with_file_names(text: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text scan."""
    return text.selectExpr(f"{FILE_NAME} AS file_name", "value AS line")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively read all files under ``paths`` (files, folders or glob patterns) in a single scan.

    Like every Spark reader, this skips hidden files and folders, whose names begin with ``_`` or ``.``.
    Use hidden names only for files that are still being written.
    """
    return with_file_names(_scan(spark, paths))


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like ``read_lines``, but add each line's ``file_path`` and its 1-based ``line_no`` within the file.

    Lines are numbered within each file split, then offset by the line count of the preceding splits. The text is
    scanned once and materialized to shared storage, and large files are neither sorted nor read by a single task.
    """
    split_expr = "concat(_metadata.file_block_start, ':', _metadata.file_path) AS split"
    text = _scan(spark, paths)
    position_exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        split_expr,
        "monotonically_increasing_id() AS place",
    )
    lines = materialize(
        text.selectExpr(f"{FILE_NAME} AS file_name", "value AS line", *position_exprs)
    )
    split_stats_df = lines.groupBy("split", "file_path", "file_block_start").agg(
        *named_columns(size="count(*)", last="max(place)")
    )
    offset_expr = "sum(size) OVER (PARTITION BY file_path ORDER BY file_block_start) - last AS shift"
    joined_df = lookup_join(
        lines, materialize(split_stats_df.selectExpr("split", offset_expr)), "split"
    )
    return joined_df.selectExpr(
        "file_path", "file_name", "place + shift AS line_no", "line"
    )


def read_lines_and_header(
    spark: SparkSession, paths: str | list[str], header_prefix: str
) -> tuple[DataFrame, str | None]:
    """Like ``read_lines``, but also return the feed's first line if it starts with ``header_prefix``.

    The line comes from the first non-empty file by name. That file is located using the sizes in the file
    listing, regardless of how many empty files precede it, and only its first line is fetched.
    """
    text = _scan(spark, paths)
    first_splits_df = text.filter("_metadata.file_block_start = 0")
    non_empty_files_df = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True
    ).filter("length > 0")
    # A compressed or BOM-only file can have a nonzero size but no lines. If so, fall back to scanning the text.
    for candidates_df in (non_empty_files_df, first_splits_df):
        first_path = candidates_df.selectExpr(
            f"min(struct({FILE_NAME}, _metadata.file_path)).file_path"
        ).first()[0]
        if first_path is None:
            break
        if first_rows := first_splits_df.filter(
            f"endswith(_metadata.file_path, {literal(urlsplit(first_path).path)})"
        ).take(1):
            return with_file_names(text), _match_header(
                first_rows[0].value, header_prefix
            )
    return with_file_names(text), None


def find_header(
    lines: DataFrame,
    header_prefix: str,
    order_by: Sequence[str] = ("file_name", "line_no"),
) -> str | None:
    """Return the first line, sorted by ``order_by``, if it starts with ``header_prefix``.

    The lowest sort key is found by reading only the ``order_by`` columns and then pushed down as a filter,
    which avoids scanning the feed's full text to fetch one line.
    """
    first_key = lines.select(*order_by).orderBy(*order_by).first()
    if first_key is None:
        return None
    is_first_line = " AND ".join(
        f"{name} = {literal(first_key[name])}" for name in order_by
    )
    return _match_header(
        lines.filter(is_first_line).select("line").orderBy("line").first().line,
        header_prefix,
    )


def is_header(header: str | None) -> str:
    """Return a SQL predicate that matches any ``line`` equal to ``header``, regardless of its position in the feed."""
    return is_in("line", [] if header is None else [header])


def drop_header(lines: DataFrame, header: str | None) -> DataFrame:
    return lines.filter(f"NOT {is_header(header)}")


def _scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    limit_listing_tasks(spark)
    return spark.read.text(paths, recursiveFileLookup=True)


def _match_header(first_line: str | None, prefix: str) -> str | None:
    return (
        first_line if first_line is not None and first_line.startswith(prefix) else None
    )
