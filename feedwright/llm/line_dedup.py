"""Line-level deduplication of boilerplate shared by many documents, such as notices, menus and licences.

Text is split on line feeds. Each line is normalized by trimming ASCII whitespace and lowercasing A-Z.
Normalized lines are compared by 128-bit hashes, which are added to a ``LineRunStore`` batch by batch.
Only hashes and line numbers are shuffled to decide which lines to drop.
"""

import string
from itertools import pairwise

from pyspark.sql import DataFrame

from feedwright.functions.sql import literal, named_columns, once
from feedwright.llm.corpus import ROW_KEY_EXPR, digest, select_texts
from feedwright.llm.line_runs import CommonLineRule, LineRunStore
from feedwright.operators.joins import lookup_join
from feedwright.sinks.revisions import replace_partitions
from feedwright.sinks.tables import create_empty_table
from feedwright.streaming.runner import Progress, Running
from feedwright.workspace import Workspace, materialize, temporary_workspaces

NUM_BATCHES = 4
_CLEANED_SCHEMA = (
    "doc_id BIGINT, n_lines BIGINT, dropped ARRAY<INT>, text STRING, batch BIGINT"
)
_LINES_EXPR = f"split(text, {literal('\n')})"


def remove_common_lines(
    docs: DataFrame, rule: CommonLineRule = CommonLineRule(), batches: int = NUM_BATCHES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, zero-based ``dropped`` line numbers and remaining ``text``.

    A common line is removed from every document except the one with the largest id, which keeps all occurrences.
    Null or empty text counts as one empty line, and text with every line removed becomes empty. Each row counts
    as a document, including duplicates. Rows tied for the largest id all keep the line, and null ids sort
    lowest. Text of any length is processed in full, in linear time.

    The corpus is loaded into a new store in about ``batches`` descending id ranges. The batch count does not
    affect the result.
    """
    spark = docs.sparkSession
    store = LineRunStore(spark, Workspace(spark).path("runs"), rule)
    hashed_docs = _hash_lines(docs, rule)
    for batch_id, id_filter in enumerate(_build_id_range_filters(hashed_docs, batches)):
        store.add(batch_id, _distinct_line_hashes(hashed_docs.filter(id_filter)))
    return _drop_common_lines(docs, hashed_docs, store)


def deduplicate_batch(docs: DataFrame, batch_id: int, store: LineRunStore) -> DataFrame:
    """Incremental version of ``remove_common_lines`` for one batch of a growing corpus, such as a crawl.

    Documents from earlier batches count towards a line's document frequency but are not reprocessed. A common
    line is kept by the document with the largest id in the first batch that contained it. Reprocessing the
    latest batch is idempotent, so this is safe to call from a stream's ``foreachBatch``.
    """
    hashed_docs = _hash_lines(docs, store.rule)
    store.add(batch_id, _distinct_line_hashes(hashed_docs))
    return _drop_common_lines(docs, hashed_docs, store)


def start_dedup_stream(
    docs: DataFrame,
    table: str,
    progress: Progress,
    rule: CommonLineRule = CommonLineRule(),
) -> Running:
    """Start a stream that writes the output of ``deduplicate_batch`` to ``table``, partitioned by ``batch``.

    The runs are stored next to the stream's checkpoint so that the two stay in sync. A batch replayed after a
    restart adds nothing to the store and overwrites its own partition, so each document appears exactly once.
    """
    create_empty_table(
        docs.sparkSession.createDataFrame([], _CLEANED_SCHEMA), table, ["batch"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_workspaces():
            deduplicated = deduplicate_batch(
                batch_df,
                batch_id,
                LineRunStore(batch_df.sparkSession, progress.of("runs").folder, rule),
            )
            replace_partitions(
                deduplicated.selectExpr("*", f"{batch_id}L AS batch"),
                table,
                f"batch = {batch_id}",
            )

    return Running(
        docs.sparkSession,
        (progress.of("stream").writer(docs).foreachBatch(write_batch).start(),),
        (table,),
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return select_texts(docs, f"hex({ROW_KEY_EXPR}) AS key")


def _hash_lines(docs: DataFrame, rule: CommonLineRule) -> DataFrame:
    """Return each document's line ``hashes`` in order, with null for lines shorter than ``rule.min_chars``."""
    lowercase_expr = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text"
    trimmed_lines_expr = (
        f"transform({_LINES_EXPR}, line -> btrim(line, {literal(string.whitespace)}))"
    )
    hashes_expr = f"transform({trimmed_lines_expr}, line -> IF(length(line) >= {int(rule.min_chars)}, {digest('line')}, NULL))"
    lowercased_docs = _with_row_key(docs).selectExpr("key", "doc_id", lowercase_expr)
    return materialize(
        lowercased_docs.selectExpr("key", "doc_id", f"{hashes_expr} AS hashes")
    )


def _build_id_range_filters(hashed_docs: DataFrame, batches: int) -> list[str]:
    """Return SQL predicates that split the documents into similarly sized id ranges, descending with nulls last."""
    boundaries = []
    if batches > 1:
        quantiles = ", ".join(literal(i / batches) for i in range(1, batches))
        boundaries = (
            hashed_docs.selectExpr(
                f"approx_percentile(doc_id, array({quantiles}), {10 * batches})"
            ).first()[0]
            or []
        )
    lower_bound_filters = [
        f"coalesce(doc_id > {boundary}, FALSE)"
        for boundary in sorted(set(boundaries), reverse=True)
    ]
    return [
        f"NOT {previous} AND {current}"
        for previous, current in pairwise(["FALSE", *lower_bound_filters, "TRUE"])
    ]


def _distinct_line_hashes(hashed_docs: DataFrame) -> DataFrame:
    # Cast to string because array_distinct uses a hash set for strings but compares binary values pairwise.
    distinct_expr = "CAST(array_distinct(CAST(array_compact(hashes) AS ARRAY<STRING>)) AS ARRAY<BINARY>)"
    return hashed_docs.selectExpr(f"explode({distinct_expr}) AS hash", "doc_id")


def _drop_common_lines(
    docs: DataFrame, hashed_docs: DataFrame, store: LineRunStore
) -> DataFrame:
    common_lines = materialize(store.common_lines()).selectExpr(
        "hex(hash) AS line", "keeper", "TRUE AS is_common"
    )
    lines = hashed_docs.selectExpr(
        "key", "doc_id", "posexplode(hashes) AS (number, hash)"
    ).filter("hash IS NOT NULL")
    flagged_lines = lookup_join(
        lines.selectExpr("key", "doc_id", "number", "hex(hash) AS line"),
        common_lines,
        "line",
    )
    dropped_lines = flagged_lines.filter("is_common AND doc_id IS DISTINCT FROM keeper")
    dropped_by_doc = materialize(
        dropped_lines.groupBy("key").agg(
            *named_columns(dropped="sort_array(collect_set(number))")
        )
    )

    joined = lookup_join(
        _with_row_key(docs), dropped_by_doc, "key", typical_rows=hashed_docs
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return joined.selectExpr(
        "doc_id",
        "coalesce(dropped, array()) AS dropped",
        f"{once(_LINES_EXPR)} AS lines",
    ).selectExpr(
        "doc_id",
        "BIGINT(size(lines)) AS n_lines",
        "dropped",
        f"array_join({remaining_lines_expr}, {literal('\n')}) AS text",
    )
