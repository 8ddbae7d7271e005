"""Measure how each source's term distribution diverges from its peers, and find its overrepresented terms.

A *group* is a ``(lang, source)`` pair. For each of the language's ``V`` vocabulary terms, a group has the smoothed
frequency, or *share*, ``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))``, where ``N`` is its total term count.
Language-level shares use the same formula. The per-term divergence is ``f = floor((p - q)**2 / (p + q))``, and its
sum over all terms is the triangular discrimination scaled by ``10**9``. Integer arithmetic keeps the results
independent of partitioning.

The pairwise sums are a sparse matrix product, computed row by row (Gustavson, ACM TOMS 1978). Each group looks up
its terms in the inverted index and scatter-adds into a dense accumulator with one entry per peer, so posting pairs
exist only within a task. A term missing from a group takes that group's *baseline*, the share of a zero count.
Baseline contributions are summed in closed form, then corrected for the terms present in both groups.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import lengths_to_offsets, runs
from feedwright.llm.term_index import WIDE_POSTINGS, index_terms, select_labelled_texts
from feedwright.operators.joins import lookup_join
from feedwright.operators.ordering import top_per_group
from feedwright.workspace import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 10**9
SMOOTHING = 2

_GROUP_KEY_EXPR = "to_json(array(lang, source)) AS group"
_DIVERGENCE_EXPR = "(p - q) * (p - q) DIV (p + q) AS value"
_TILE_COLUMNS = ("lang", "band", "low", "high")


@dataclass(frozen=True)
class TilingConfig:
    """Limits on the work per task. These settings do not affect results.

    A tile pairs two blocks of at most ``block_sources`` groups over one band, a hash bucket of terms with about
    ``band_postings`` postings per block. For ``wide_postings``, see ``index_terms``.
    """

    block_sources: int = 512
    band_postings: int = 250_000
    wide_postings: int = WIDE_POSTINGS


@dataclass(frozen=True)
class SourceAudit:
    """Results of a source divergence audit.

    ``pairs`` has one row per group and ``peer`` (another source in the same language). ``terms`` has one row per
    ``term`` among the group's most overrepresented relative to its language. Both include ``lang``, ``source``,
    ``value`` and its descending ``rank`` within the group. ``baselines`` holds each group's ``baseline``, and
    ``shares`` holds its ``p`` for each ``term`` it contains.
    """

    pairs: DataFrame
    terms: DataFrame
    baselines: DataFrame
    shares: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    tiling: TilingConfig = TilingConfig(),
) -> SourceAudit:
    """Compare each language's sources over the terms that appear in at least ``min_documents`` of its documents.

    ``docs`` requires ``lang``, ``source`` and ``text``; nulls are treated as empty strings. Rows are not deduplicated
    and texts are not truncated. A group with no terms is compared using its baseline, and all pairs have value 0
    if the language's vocabulary is empty. A language with one source has no pairs, and an empty corpus returns
    no rows. Ties are broken by the UTF-8 byte order of the peer or term.
    """
    index = materialize(index_terms(docs, min_documents, tiling.wide_postings))
    groups = materialize(_compute_group_stats(docs, index, tiling))
    joined = lookup_join(
        index.selectExpr("*", _GROUP_KEY_EXPR), groups.drop("lang", "source"), "group"
    )
    postings = joined.selectExpr("*", f"{_smoothed_share_expr('count', 'total')} AS p")
    baselines = groups.select("lang", "source", "baseline")
    shares = postings.select("lang", "source", "term", "p")
    return SourceAudit(
        _compute_pairwise_divergence(groups, postings),
        _find_overrepresented_terms(postings, top_terms),
        baselines,
        shares,
    )


def explain_pairs(
    audit: SourceAudit, pairs: DataFrame, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return the terms that contribute most to the divergence of each ``(lang, source, peer)`` in ``pairs``.

    Each row has the ``term``, the source's share ``p``, the peer's share ``q``, the contribution ``value`` and its
    ``rank``. Ties are broken by the term's UTF-8 byte order. Terms missing from both groups are omitted, pairs are
    deduplicated, and pairs with a null or unknown group are dropped. Texts are not rescanned, but the cost grows
    with the number of terms per pair, so pass only the pairs of interest, such as each source's most divergent peer.
    """
    source_baselines = audit.baselines.toDF("lang", "source", "own_baseline")
    peer_baselines = audit.baselines.toDF("lang", "peer", "peer_baseline")
    requested_pairs = (
        pairs.select("lang", "source", "peer")
        .distinct()
        .join(source_baselines, ["lang", "source"])
    )
    group_keys_expr = "explode(array(to_json(array(lang, source)), to_json(array(lang, peer)))) AS group"
    pair_groups = materialize(
        requested_pairs.join(peer_baselines, ["lang", "peer"]).selectExpr(
            "*", group_keys_expr
        )
    )
    share_aggs = named_columns(
        p="coalesce(max(share) FILTER (WHERE member = source), max(own_baseline))",
        q="coalesce(max(share) FILTER (WHERE member = peer), max(peer_baseline))",
    )
    scored_terms = (
        lookup_join(
            audit.shares.selectExpr(
                _GROUP_KEY_EXPR, "source AS member", "term", "p AS share"
            ),
            pair_groups,
            "group",
        )
        .filter("peer IS NOT NULL")
        .groupBy("lang", "source", "peer", "term")
        .agg(*share_aggs)
        .selectExpr("*", _DIVERGENCE_EXPR)
    )
    ranked = top_per_group(
        scored_terms, ["lang", "source", "peer"], "value DESC, term", top_terms
    )
    return ranked.withColumnRenamed("position", "rank")


def _smoothed_share_expr(count_expr: str, total_expr: str) -> str:
    smoothed = f"CAST({count_expr} + {SMOOTHING} AS DECIMAL(20))"
    return f"(1 + {smoothed} * {SCALE} DIV greatest({total_expr} + {SMOOTHING} * vocabulary, 1))"


def _compute_group_stats(
    docs: DataFrame, index: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return the totals, ``baseline``, ``block`` and ``slot`` within that block for every group in ``docs``."""
    zero_counts = select_labelled_texts(docs).selectExpr(
        "lang", "source", "0L AS count"
    )
    totals = (
        zero_counts.union(index.select("lang", "source", "count"))
        .groupBy("lang", "source")
        .agg(*named_columns(total="sum(count)", postings="count_if(count > 0)"))
    )
    vocab_sizes = index.groupBy("lang").agg(
        *named_columns(terms="count(DISTINCT term)")
    )
    # Each window partition has one row per source in the language, about the size of a single group's output.
    numbered = totals.join(vocab_sizes, "lang", "left").selectExpr(
        "*",
        "coalesce(terms, 0) AS vocabulary",
        "row_number() OVER (PARTITION BY lang ORDER BY source) - 1 AS number",
        "sum(total) OVER (PARTITION BY lang) AS lang_total",
    )
    block_size = int(tiling.block_sources)
    return (
        numbered.selectExpr(
            "*", f"number DIV {block_size} AS block", f"number % {block_size} AS slot"
        )
        .selectExpr(
            "*", "sum(postings) OVER (PARTITION BY lang, block) AS block_postings"
        )
        .selectExpr(
            *(
                "lang",
                "source",
                _GROUP_KEY_EXPR,
                "total",
                "lang_total",
                "vocabulary",
                "block",
                "slot",
            ),
            f"{_smoothed_share_expr('0', 'total')} AS baseline",
            "max(block) OVER (PARTITION BY lang) AS last_block",
            f"max(block_postings) OVER (PARTITION BY lang) DIV {int(tiling.band_postings)} + 1 AS bands",
        )
    )


def _find_overrepresented_terms(postings: DataFrame, limit: int) -> DataFrame:
    overrepresented = postings.selectExpr(
        "*", f"{_smoothed_share_expr('lang_count', 'lang_total')} AS q"
    ).filter("p > q")
    scored_terms = overrepresented.selectExpr(
        "lang", "source", "term", _DIVERGENCE_EXPR
    )
    return top_per_group(
        scored_terms, ["lang", "source"], "value DESC, term", limit
    ).withColumnRenamed("position", "rank")


def _compute_pairwise_divergence(groups: DataFrame, postings: DataFrame) -> DataFrame:
    def assign_tiles(df: DataFrame, band_expr: str, *columns: str) -> DataFrame:
        banded = df.selectExpr("*", f"{band_expr} AS band").selectExpr(
            "*", "explode(sequence(0, last_block)) AS other"
        )
        block_exprs = ("least(block, other) AS low", "greatest(block, other) AS high")
        # Both sides derive block and slot from ``groups``. Re-alias them to avoid ambiguous column references.
        return banded.selectExpr(
            "lang", "band", *block_exprs, "block AS block", "slot AS slot", *columns
        )

    tiled_groups = assign_tiles(
        groups, "explode(sequence(0, bands - 1))", "source", "baseline", "vocabulary"
    )
    tiled_postings = assign_tiles(postings, "pmod(xxhash64(term), bands)", "term", "p")
    tiles = tiled_groups.groupBy(*_TILE_COLUMNS).cogroup(
        tiled_postings.groupBy(*_TILE_COLUMNS)
    )
    partial_sums = tiles.applyInArrow(
        _compute_tile_divergence, "lang STRING, a STRING, b STRING, value BIGINT"
    )
    symmetric_pairs_expr = (
        "inline(array(struct(a AS source, b AS peer), struct(b AS source, a AS peer)))"
    )
    return (
        partial_sums.groupBy("lang", "a", "b")
        .agg(*named_columns(value="sum(value)"))
        .selectExpr("lang", symmetric_pairs_expr, "value")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, peer) AS rank",
        )
    )


def _term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


@dataclass
class _Block:
    """A block's groups and their postings in one band, both ordered by slot."""

    sources: pa.Array
    baselines: np.ndarray
    slots: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, block_id: int, members: pa.Table, cells: pa.Table) -> "_Block":
        members, cells = (
            table.filter(table["block"].to_numpy() == block_id).sort_by("slot")
            for table in (members, cells)
        )
        postings = (
            cells[name].to_numpy().astype(np.int64) for name in ("slot", "code", "p")
        )
        return cls(
            members["source"].combine_chunks(),
            members["baseline"].to_numpy(),
            *postings,
        )

    def against_baseline(self, peer_baseline: int) -> np.ndarray:
        """Return each group's adjustment to the baseline-only divergence, assuming the peer has none of its terms."""
        slots, shares, counts = self._histogram
        sums = np.zeros(len(self.baselines), np.int64)
        np.add.at(
            sums,
            slots,
            counts
            * (
                _term_divergence(shares, peer_baseline)
                - _term_divergence(self.baselines, peer_baseline)[slots]
            ),
        )
        return sums

    @cached_property
    def _histogram(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count postings by slot and share. This saves work because most terms have one of a few small counts."""
        packed_keys, counts = np.unique(
            self.slots << 32 | self.shares, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _compute_tile_divergence(
    key: tuple[pa.Scalar, ...], members: pa.Table, cells: pa.Table
) -> pa.Table:
    """Compute one band's partial divergence between each low-block group and each later high-block group."""
    lang, band, low, high = (part.as_py() for part in key)
    terms = cells["term"].combine_chunks().dictionary_encode()
    cells = cells.select(["block", "slot", "p"]).append_column("code", terms.indices)
    row_block = _Block.of(low, members, cells)
    peer_block = _Block.of(high, members, cells)

    sums = _shared_term_corrections(
        row_block, peer_block, len(terms.dictionary), later_only=low == high
    )
    sums += np.array(
        [peer_block.against_baseline(baseline) for baseline in row_block.baselines]
    )
    sums += np.array(
        [row_block.against_baseline(baseline) for baseline in peer_block.baselines]
    ).T
    if band == 0:
        sums += members["vocabulary"][0].as_py() * _term_divergence(
            row_block.baselines[:, None], peer_block.baselines
        )
    a, b = (
        np.triu_indices(len(sums), 1)
        if low == high
        else np.indices(sums.shape).reshape(2, -1)
    )
    pair_columns = {
        "lang": pa.repeat(lang, len(a)),
        "a": row_block.sources.take(a),
        "b": peer_block.sources.take(b),
    }
    return pa.table(pair_columns | {"value": sums[a, b]})


def _shared_term_corrections(
    row_block: _Block, peer_block: _Block, term_count: int, later_only: bool
) -> np.ndarray:
    """Compute divergence corrections for terms in both groups. Each row visits a peer posting at most once."""
    order = np.argsort(peer_block.terms, kind="stable")
    posting_slots = peer_block.slots[order]
    posting_shares = peer_block.shares[order]
    offsets = lengths_to_offsets(np.bincount(peer_block.terms, minlength=term_count))
    starts, ends = offsets[:-1].copy(), offsets[1:]
    sums = np.zeros((len(row_block.baselines), len(peer_block.baselines)), np.int64)
    for run_start, run_end in runs(row_block.slots):
        row = row_block.slots[run_start]
        terms = row_block.terms[run_start:run_end]
        if later_only:
            starts[terms] += 1
        lengths = ends[terms] - starts[terms]
        indices = np.arange(lengths.sum()) + np.repeat(
            starts[terms] - lengths_to_offsets(lengths)[:-1], lengths
        )
        p = np.repeat(row_block.shares[run_start:run_end], lengths)
        q = posting_shares[indices]
        slots = posting_slots[indices]
        row_baseline = row_block.baselines[row]
        peer_baselines = peer_block.baselines
        uncorrected = (
            _term_divergence(p, peer_baselines[slots])
            + _term_divergence(row_baseline, q)
            - _term_divergence(row_baseline, peer_baselines)[slots]
        )
        np.add.at(sums[row], slots, _term_divergence(p, q) - uncorrected)
    return sums
