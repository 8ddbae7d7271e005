"""Build a prefix trie over conversations to find shared prefixes and measure the savings from deduplicating them.

Each distinct prefix of turns is a node, and the conversations that start with it are its members. A trainer
that processes a shared prefix once skips its text for all members but one. Turns are compared by a
128-bit digest of role and text, so the texts are read once and not shuffled.

Conversations are split into segments with a bounded number of turns. A segment's path starts with a *stem*, the
digest of all preceding turns, so equal prefixes still match while row size stays bounded for long conversations.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import to_list_array
from feedwright.llm.corpus import DIGEST_BYTES, TEXT_EXPR, digest
from feedwright.llm.trie_forest import SEQUENCES_PER_BLOCK, trie_nodes
from feedwright.operators.joins import lookup_join
from feedwright.operators.ordering import running_total
from feedwright.workspace import materialize

SEGMENT_TURNS = 64
_DIGESTS_PER_BATCH = 10_000
_TURN_DIGEST = digest("concat(length(role), ':', role, text)")


@dataclass(frozen=True)
class ConversationTrie:
    """A conversation prefix trie, stored as three DataFrames.

    Attributes:
        nodes: One row per node, with its id (``node``), smallest member id (``conv_id``), ``depth`` in turns,
            parent's smallest member id (``parent_conv_id``), member count (``n_convs``) and child count
            (``n_children``). ``n_leaves`` and ``saved_chars`` are subtree totals that include the node itself.
        ends: The terminal ``node`` of each ``conv_id``.
        steps: The digest (``symbol``) of each turn, keyed by ``conv_id`` and ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame
    steps: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    block_sequences: int = SEQUENCES_PER_BLOCK,
) -> ConversationTrie:
    """Build the trie from ``turns``, which has the columns ``conv_id`` (integer), ``turn``, ``role`` and ``text``.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by role
    and text. Duplicate rows count as repeated turns. Rows with a null ``conv_id`` and extra columns are ignored.
    Ids in ``conversations`` that have no turns are included and end at the root, which has depth 0 and no
    parent. If there are no conversations, the trie has no nodes. Texts and conversations may have any length.

    ``segment_turns`` and ``block_sequences`` limit row size and task size, and do not affect the result.
    """
    segments = materialize(
        _build_segments(
            _number_turns(turns, segment_turns), conversations, segment_turns
        )
    )
    build_nodes = partial(
        trie_nodes, max_symbols=segment_turns + 1, block_sequences=block_sequences
    )
    sequences = segments.selectExpr(
        "*", "1L AS members", "0L AS children", "0L AS forks", "0L AS saved"
    )
    if not (continuations := sequences.filter("start > 0")).isEmpty():
        sequences = materialize(
            _with_continuation_totals(
                segments, build_nodes(continuations).filter("parent_least IS NULL")
            )
        )
    # Keep the first stem as the root. Every other stem duplicates the last node of the previous segment.
    nodes = build_nodes(sequences).filter("parent_least IS NOT NULL OR depth = 0")
    columns = named_columns(
        node="node",
        conv_id="least",
        depth="depth",
        parent_conv_id="parent_least",
        n_convs="members",
        n_children="children",
        n_leaves="forks + 1",
        saved_chars="saved",
    )
    ends = segments.filter("is_last").selectExpr(
        "least AS conv_id", f"{digest('path')} AS node"
    )
    symbols_expr = f"transform(lengths, (_, at) -> substring(path, at * {DIGEST_BYTES} + 1, {DIGEST_BYTES}))"
    exploded = segments.selectExpr(
        "least", "start", f"posexplode({symbols_expr}) AS (at, symbol)"
    ).filter("at > 0")
    steps = exploded.selectExpr("least AS conv_id", "start + at AS depth", "symbol")
    return ConversationTrie(nodes.select(*columns), ends, steps)


def with_turns(trie: ConversationTrie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn, looked up in the trie's source ``turns``.

    The result is the conversation table with each shared prefix stored once. To read a conversation backwards,
    start at its node in ``ends`` and repeatedly move to the node at ``depth - 1`` whose ``conv_id`` equals the
    current ``parent_conv_id``. Role and text are null for the root; elsewhere nulls become empty strings.
    Turns are deduplicated before the join.
    """
    distinct_turns = _given(turns).select("role", "text").distinct()
    turn_lookup = materialize(
        distinct_turns.selectExpr(f"hex({_TURN_DIGEST}) AS symbol", "role", "text")
    )
    joined = trie.nodes.join(trie.steps, ["conv_id", "depth"], "left")
    nodes = materialize(joined.selectExpr(*trie.nodes.columns, "hex(symbol) AS symbol"))
    return lookup_join(nodes, turn_lookup, "symbol").drop("symbol")


def with_end_digests(trie: ConversationTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-separated ids of the conversations ending there.

    The ids are range-partitioned so that sorting and serialization are spread evenly across the cluster. SHA-256
    is sequential, so each node's chunks then stream through a single task, which holds only a few at a time.
    """
    sorted_ends = (
        materialize(trie.ends)
        .repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
    )
    chunks = sorted_ends.mapInArrow(
        _serialize_ids, "node BINARY, first BIGINT, ids BINARY"
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "first")
    digests = sorted_chunks.mapInArrow(_hash_id_chunks, "node BINARY, digest STRING")
    joined = trie.nodes.join(digests, "node", "left")
    return joined.selectExpr(
        *trie.nodes.columns, "coalesce(digest, sha2('', 256)) AS ends_sha256"
    )


def _given(turns: DataFrame) -> DataFrame:
    role_expr = "coalesce(CAST(role AS STRING), '') AS role"
    return turns.selectExpr(
        "BIGINT(conv_id) AS conv_id", "turn", role_expr, f"{TEXT_EXPR} AS text"
    ).filter("conv_id IS NOT NULL")


def _number_turns(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Return each turn's ``symbol``, ``chars``, row number (``running``) and conversation turn count (``total``).

    Conversations that have no ties and are shorter than a segment are sorted later within a single row. Their
    turns skip the global sort and all get row number 1 and a null total.
    """
    normalized = _given(turns)
    turn_counts = normalized.groupBy("conv_id", "turn", "role").count()
    conv_stats = turn_counts.groupBy("conv_id").agg(
        *named_columns(has_ties="max(count) > 1", turns="sum(count)")
    )
    convs_to_sort = materialize(
        conv_stats.filter(f"has_ties OR turns >= {int(segment_turns)}").drop("turns")
    )

    columns = (
        "conv_id",
        "turn",
        "role",
        f"{_TURN_DIGEST} AS symbol",
        "length(text) AS chars",
    )
    default_numbering = ("1L AS running", "BIGINT(NULL) AS total")
    if convs_to_sort.isEmpty():
        return normalized.selectExpr(*columns, *default_numbering)
    # Only conversations with tied turns need the text as a sort key.
    tie_break_expr = (
        "CASE has_ties WHEN TRUE THEN text WHEN FALSE THEN '' END AS tie_break"
    )
    symbols = materialize(
        lookup_join(normalized, convs_to_sort, "conv_id").selectExpr(
            *columns, tie_break_expr
        )
    )
    numbered = running_total(
        symbols.filter("tie_break IS NOT NULL"),
        "conv_id",
        ["turn", "role", "tie_break"],
    )
    return numbered.unionByName(
        symbols.filter("tie_break IS NULL").selectExpr("*", *default_numbering)
    )


def _build_segments(
    numbered_turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Group turns into segments: ``least`` (conversation id), ``start`` (turn offset), ``path``, ``lengths``, ``is_last``."""
    segmented_turns = numbered_turns.selectExpr(
        "conv_id AS least",
        f"(running - 1) DIV {int(segment_turns)} * {int(segment_turns)} AS start",
        "struct(running, turn, role, symbol, chars) AS step",
        "total",
    )
    # A conversation that ends on a segment boundary gets an empty segment so it counts as a member of that stem.
    empty_segments = numbered_turns.filter(
        f"running = total AND total % {int(segment_turns)} = 0"
    ).select("conv_id", "total")
    if conversations is not None:
        empty_segments = empty_segments.union(
            conversations.filter("conv_id IS NOT NULL").selectExpr(
                "BIGINT(conv_id)", "0L"
            )
        )
    is_last_expr = f"coalesce(max(total) <= start + {int(segment_turns)}, start = 0)"
    grouped = (
        segmented_turns.unionByName(
            empty_segments.toDF("least", "start"), allowMissingColumns=True
        )
        .groupBy("least", "start")
        .agg(
            *named_columns(steps="sort_array(collect_list(step))", is_last=is_last_expr)
        )
    )
    segments = grouped.selectExpr(
        "*", "binary(concat_ws('', CAST(steps.symbol AS ARRAY<STRING>))) AS symbols"
    )
    preceding_window = "PARTITION BY least ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_hashes = ", ".join(
        f"bit_xor(xxhash64({salt}, start, symbols)) OVER ({preceding_window})"
        for salt in range(2)
    )
    stem_expr = digest(f"concat_ws(':', start, {prefix_hashes})")
    return segments.selectExpr(
        "least",
        "start",
        f"concat({stem_expr}, symbols) AS path",
        "array_prepend(steps.chars, 0) AS lengths",
        "is_last",
    )


def _with_continuation_totals(segments: DataFrame, stems: DataFrame) -> DataFrame:
    """Attach the totals of later segments to the end of each segment, so that subtree totals span segments.

    A stem's subtree totals propagate only through its smallest member, to all of that member's earlier segments.
    """
    descending_window = "PARTITION BY least ORDER BY start DESC"
    over_later_segments = (
        f"OVER ({descending_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    totals = stems.selectExpr(
        "least", "depth AS start", "struct(children, forks, saved) AS stem"
    )
    return (
        segments.join(totals, ["least", "start"], "left")
        .selectExpr(
            *segments.columns,
            "1L AS members",
            f"coalesce(lag(stem.children) OVER ({descending_window}), 0) AS children",
            f"coalesce(sum(stem.forks) {over_later_segments}, 0) AS forks_from_end",
            f"coalesce(sum(stem.saved) {over_later_segments}, 0) AS saved",
        )
        .selectExpr(
            "* EXCEPT (forks_from_end)",
            "forks_from_end - greatest(children - 1, 0) AS forks",
        )
    )


def _serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        node_runs = pc.run_end_encode(batch["node"])
        run_lengths = np.diff(node_runs.run_ends, prepend=0)
        ids = pc.binary_join(
            to_list_array(batch["conv_id"].cast(pa.string()), run_lengths), ","
        ).cast(pa.binary())
        first_ids = batch["conv_id"].take(node_runs.run_ends.to_numpy() - run_lengths)
        yield pa.record_batch(
            {"node": node_runs.values, "first": first_ids, "ids": ids}
        )


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, key=itemgetter(0)):
            hasher = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                hasher.update(b"," + ids)
            yield {"node": node, "digest": hasher.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), _DIGESTS_PER_BATCH)
    )
