"""Find groups of near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Filter out documents with too many corpus-unique shingles to reach the similarity threshold.
   Then deduplicate identical shingle sets, keeping one representative of each.
2. Sort shingles in a global order, rarest first, so similar sets share a prefix token. All sets with a given
   prefix token go to the block keyed by their minimum node id, which puts near-duplicates in the same block.
3. Join each block using a prefix tree. Large blocks are first joined within random partitions, which connects
   a group of near-duplicates in linear time. Only members outside the largest component are then joined with
   the whole block. Before that step, large blocks are merged if their overlap would cause many redundant
   comparisons, as happens with pages generated from the same template.
4. Emit spanning edges rather than all pairs. Their connected components are the duplicate groups.
   Only ``build_similarity_graph``, for callers that need every edge, joins all partition pairs in a block.

Shingles are compared by 58-bit hashes, and sets by 128-bit digests.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, monotonically_increasing_id

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import (
    Words,
    flatten_list_array,
    to_list_array,
    map_group_batches,
    lengths_to_offsets,
    run_start_mask,
    runs,
    slice_text_batches,
)
from feedwright.llm.corpus import (
    ROW_KEY_EXPR,
    broadcast_if_small,
    semi_join_keys,
    anti_join_keys,
    select_texts,
)
from feedwright.llm.prefix_tree import join_similar_sets
from feedwright.operators.components import connected_components
from feedwright.workspace import materialize

_HASH_BITS = 58
_PROFILE = "doc_id BIGINT, key BINARY, size BIGINT, digest BINARY, lowest ARRAY<BIGINT>"
_LINK = pa.struct({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``min_percent``.

    ``part_sets`` and ``part_shingles`` limit how much data a task joins at a time. They do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    part_sets: int = 256
    part_shingles: int = 150_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity lies between 1 and 100 percent"
            )


@dataclass(frozen=True)
class SimilarityGraph:
    """Similarity join result, with identical shingle sets collapsed into equivalence classes.

    ``members`` holds each document's ``doc_id``, ``class_id`` and ``n_links`` (the number of other documents
    similar to it). ``pairs`` has one row per pair of similar classes ``a`` and ``b``, with their ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its group's minimum id) and ``group_size``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the shingle size
    yields one shingle. A text with no words has no shingles and matches nothing. Rows are matched on text alone,
    even if they share an id. ``component_id`` is null if every id in the group is null.
    """
    members, groups = _group_rows(docs, similarity)
    return members.join(groups, "group", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each group. All rows with no words are kept."""
    members, groups = _group_rows(docs, similarity)
    duplicates = members.join(groups, "group").filter("row != first.row")
    duplicates = materialize(
        duplicates.selectExpr("key", "key = first.key AS repeats_first").distinct()
    )
    deduplicated = anti_join_keys(docs, duplicates)
    repeated_first_keys = duplicates.filter("repeats_first")
    if repeated_first_keys.isEmpty():
        return deduplicated
    return deduplicated.union(
        semi_join_keys(docs, repeated_first_keys).dropDuplicates(["doc_id", "text"])
    )


def build_similarity_graph(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityGraph:
    """Build the graph of all similar pairs, not just their connected components. Class ids are local to the result.

    A group of n distinct near-duplicates has about n * n / 2 edges, so prefer ``find_duplicate_groups`` to deduplicate.
    """
    profiles, classes = _group_identical_sets(docs, similarity)
    sets = _build_ordered_sets(docs, classes, similarity)
    blocks = _build_candidate_blocks(sets, similarity).selectExpr(
        "*", "node AS label", "pmod(xxhash64(node), parts) AS part"
    )
    probe_side = _assign_to_tiles(
        blocks, "array(part)", "sequence(part, parts - 1)", stored=False
    )
    tiles = probe_side.union(
        _assign_to_tiles(blocks, "sequence(0, part)", "array(part)", stored=True)
    )
    pairs = materialize(
        _join_tiles(tiles, sets, _find_all_edges, similarity).distinct()
    )

    members = profiles.join(classes, "digest", "left").selectExpr(
        "doc_id", "coalesce(node, row) AS class_id"
    )
    class_sizes = materialize(
        members.groupBy("class_id").agg(*named_columns(n="count(*)"))
    )
    neighbors = pairs.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).toDF("linked", "class_id")
    neighbor_sizes = (
        neighbors.join(class_sizes, "class_id")
        .selectExpr("linked AS class_id", "n")
        .union(class_sizes)
    )
    degrees = materialize(
        neighbor_sizes.groupBy("class_id").agg(*named_columns(n_links="sum(n) - 1"))
    )
    return SimilarityGraph(
        members.join(degrees, "class_id").select("doc_id", "class_id", "n_links"), pairs
    )


def _group_identical_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle profile of each ``row`` and the classes of identical sets that could have a match."""
    profiles = select_texts(docs, f"{ROW_KEY_EXPR} AS key").mapInArrow(
        partial(_profile_shingle_sets, similarity=similarity), _PROFILE
    )
    profiles = materialize(profiles.withColumn("row", monotonically_increasing_id()))
    return profiles, materialize(_find_candidate_classes(profiles, similarity))


def _group_rows(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``group``, and the multi-row groups with their ``first`` row and size."""
    profiles, classes = _group_identical_sets(docs, similarity)
    components = _find_components(
        _build_ordered_sets(docs, classes, similarity), similarity
    )
    labels = classes.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS group"
    )
    members = profiles.join(materialize(labels), "digest", "left")
    members = materialize(
        members.selectExpr(
            "row", "doc_id", "key", "size", "coalesce(group, row) AS group"
        )
    )
    first_row_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, key, row))"
    groups = members.groupBy("group").agg(
        *named_columns(first=first_row_expr, group_size="count(*)")
    )
    return members, materialize(groups.filter("group_size > 1"))


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    shingles = (words.ngrams(shingle_words) >> (64 - _HASH_BITS)).view(np.int64)
    for start, length in zip(
        lengths_to_offsets(words.lengths).tolist(), words.lengths.tolist()
    ):
        doc_shingles = np.sort(
            shingles[start : start + max(length - shingle_words + 1, min(length, 1))]
        )
        yield doc_shingles[run_start_mask(doc_shingles)]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(sets), [len(shingles) for shingles in sets])


def _profile_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each set's size and digest, and sample its shingles from the low end of the hash range.

    All documents use the same range, so a shingle that is unique in the sample is unique in the corpus. The range
    is wide enough for an original text to exceed the number of unique shingles a near-duplicate can have.
    """
    hash_cutoff = (min(100, 112 - similarity.min_percent) << _HASH_BITS) // 100
    for batch in slice_text_batches(batches):
        sets = list(_build_shingle_sets(batch["text"], similarity.shingle_words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "size": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "lowest": _sets_to_list_array(
                    [
                        shingles[: np.searchsorted(shingles, hash_cutoff)]
                        for shingles in sets
                    ]
                ),
            }
        )


def _find_candidate_classes(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that could have a match, each with a representative row as ``node``."""
    rows_by_shingle = profiles.selectExpr("row", "explode(lowest) AS shingle").groupBy(
        "shingle"
    )
    unique_counts = rows_by_shingle.agg(
        *named_columns(row="max(row)", n="count(*)")
    ).filter("n = 1")
    unique_counts = unique_counts.groupBy("row").agg(
        *named_columns(n_unique="count(*)")
    )
    candidates = profiles.join(unique_counts, "row", "left").filter(
        f"size > 0 AND 100 * coalesce(n_unique, 0) <= {100 - similarity.min_percent} * size"
    )
    return candidates.groupBy("digest").agg(
        *named_columns(node="min(row)", key="min_by(key, row)")
    )


def _build_ordered_sets(
    docs: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's set ``size``, its shared shingles as ascending ``tokens``, and its ``prefix`` length."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(_build_shingle_sets(batch["text"], similarity.shingle_words))
            yield pa.record_batch(
                {"node": batch["node"], "shingles": _sets_to_list_array(sets)}
            )

    representatives = select_texts(docs, f"{ROW_KEY_EXPR} AS key").join(
        broadcast_if_small(classes.drop("digest")), "key"
    )
    sets = (
        representatives.select("node", "text")
        .distinct()
        .mapInArrow(compute_shingles, "node BIGINT, shingles ARRAY<BIGINT>")
    )
    sets = materialize(sets.selectExpr("*", "size(shingles) AS size"))
    postings = sets.selectExpr("node", "explode(shingles) AS shingle")
    # A token is the shingle hash with its log2 frequency in the high bits, so tokens sort rarest first.
    shared = (
        postings.groupBy("shingle").agg(*named_columns(n="count(*)")).filter("n > 1")
    )
    shared = materialize(
        shared.selectExpr("shingle", "CAST(least(log2(n), 31) AS TINYINT) AS magnitude")
    )
    token_expr = f"shiftleft(CAST(magnitude AS BIGINT), {_HASH_BITS}) | shingle"
    ordered = (
        postings.join(shared, "shingle")
        .groupBy("node")
        .agg(*named_columns(tokens=f"sort_array(collect_list({token_expr}))"))
    )
    prefix_length_expr = f"size(tokens) + 1 - CAST(({similarity.min_percent}L * size + 99) DIV 100 AS INT)"
    ordered = ordered.join(sets.select("node", "size"), "node").selectExpr(
        "*", f"{prefix_length_expr} AS prefix"
    )
    return materialize(ordered.filter("prefix > 0"))


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` with at least one edge."""
    members = _build_candidate_blocks(sets, similarity)
    # Partition large blocks with two different salts, so the second partitioning connects the partitions of the first.
    salted = members.selectExpr("*", "explode(sequence(1, least(parts, 2))) AS deal")
    tiles = salted.selectExpr(
        "node", "xxhash64(block, deal, pmod(xxhash64(deal, node), parts)) AS tile"
    )
    tiles = tiles.selectExpr("*", "TRUE AS stored", "TRUE AS probes", "node AS label")
    edges = materialize(_join_tiles(tiles, sets, _find_spanning_edges, similarity))
    components = materialize(connected_components(edges))

    large_blocks = members.filter("parts > 1")
    if large_blocks.isEmpty():
        return components
    large_blocks = large_blocks.join(components, "node", "left").selectExpr(
        *members.columns, "coalesce(component, node) AS label"
    )
    tiles = _outsider_tiles(
        materialize(_merge_overlapping_blocks(materialize(large_blocks))), similarity
    )
    missed_edges = materialize(
        _join_tiles(tiles, sets, _find_spanning_edges, similarity)
    )
    return (
        components
        if missed_edges.isEmpty()
        else materialize(connected_components(edges.union(missed_edges)))
    )


def _num_parts_expr(similarity: SimilarityConfig) -> str:
    by_count = f"count(*) / {similarity.part_sets}"
    by_size = f"sum(size) / {similarity.part_shingles}"
    return f"least(ceil(greatest({by_count}, {by_size})), count(*))"


def _build_candidate_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes and partition count (``parts``) of each ``block``. Every similar pair shares a block."""
    with_counts = sets.selectExpr("*", "size(tokens) AS n")
    prefixes = with_counts.selectExpr(
        "node", "size", "n", "posexplode(slice(tokens, 1, prefix)) AS (at, token)"
    )
    # Positional filter: the overlap of two sets can only include their first shared token and the tokens after it.
    max_match_size_expr = f"{100 + similarity.min_percent}L * (n - at) DIV {similarity.min_percent} - size"
    prefixes = prefixes.selectExpr(
        "node", "size", "token", f"INT({max_match_size_expr}) AS allows"
    )
    bounds = named_columns(
        block="min(node)", smallest="min(size)", allowed="max(allows)", n="count(*)"
    )
    token_stats = materialize(
        prefixes.groupBy("token").agg(*bounds).filter("n > 1").drop("n")
    )
    candidates = prefixes.join(token_stats, "token").filter(
        "smallest <= allows AND size <= allowed"
    )
    members = materialize(candidates.select("block", "node", "size").distinct())
    partition_counts = materialize(
        members.groupBy("block").agg(*named_columns(parts=_num_parts_expr(similarity)))
    )
    return materialize(members.join(partition_counts, "block"))


def _merge_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Merge each ``family`` of blocks connected by shared nodes, if that reduces the number of pairwise comparisons."""
    min_blocks = members.groupBy("node").agg(*named_columns(a="min(block)"))
    block_components = connected_components(
        members.join(min_blocks, "node").selectExpr("a", "block AS b")
    )
    with_family = members.join(
        materialize(block_components).toDF("block", "family"), "block", "left"
    )
    unmerged = materialize(
        with_family.selectExpr(
            "block", "node", "size", "label", "coalesce(family, block) AS family"
        )
    )
    merged = unmerged.selectExpr(
        "family AS block", "node", "size", "label", "family"
    ).distinct()

    def estimate_comparisons(blocks: DataFrame, output_col: str) -> DataFrame:
        group_sizes = blocks.groupBy("family", "block", "label").agg(
            *named_columns(n="count(*)")
        )
        block_costs = group_sizes.groupBy("family", "block").agg(
            *named_columns(pairs="pow(sum(n), 2) - pow(max(n), 2)")
        )
        return block_costs.groupBy("family").agg(
            *named_columns(**{output_col: "sum(pairs)"})
        )

    costs = estimate_comparisons(unmerged, "if_apart").join(
        estimate_comparisons(merged, "if_fused"), "family"
    )
    to_merge = materialize(costs.filter("if_fused < if_apart").select("family"))
    blocks = unmerged.join(to_merge, "family", "left_anti").unionByName(
        merged.join(to_merge, "family", "left_semi")
    )
    return blocks.drop("family")


def _outsider_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that compare each member outside a block's largest component with every other member of the block.

    These outsiders occupy the block's first partitions, each of which is paired with itself and all later partitions.
    """
    group_sizes = members.groupBy("block", "label").agg(*named_columns(n="count(*)"))
    largest_groups = materialize(
        group_sizes.groupBy("block").agg(
            *named_columns(main="max(struct(n, label)).label")
        )
    )
    flagged = members.join(largest_groups, "block").selectExpr(
        "*", "label != main AS is_outsider"
    )
    partitions_per_side = flagged.groupBy("block", "is_outsider").agg(
        *named_columns(n=_num_parts_expr(similarity))
    )
    partition_counts = partitions_per_side.groupBy("block").agg(
        *named_columns(outer_parts="sum(IF(is_outsider, n, 0))", parts="sum(n)")
    )
    inner_partition_expr = "outer_parts + pmod(xxhash64(node), parts - outer_parts)"
    partitioned = flagged.join(
        materialize(partition_counts.filter("outer_parts > 0")), "block"
    ).selectExpr(
        "*",
        f"IF(is_outsider, pmod(xxhash64(node), outer_parts), {inner_partition_expr}) AS part",
    )
    probe_side = _assign_to_tiles(
        partitioned.filter("is_outsider"),
        "array(part)",
        "sequence(part, parts - 1)",
        stored=False,
    )
    return probe_side.union(
        _assign_to_tiles(
            partitioned,
            "sequence(0, least(part, outer_parts - 1))",
            "array(part)",
            stored=True,
        )
    )


def _assign_to_tiles(
    members: DataFrame, rows_expr: str, columns_expr: str, stored: bool
) -> DataFrame:
    """Replicate members across the given tile rows and columns, as the build side if ``stored``, else the probe side."""
    replicated = members.withColumn("i", explode(expr(rows_expr))).withColumn(
        "j", explode(expr(columns_expr))
    )
    side_exprs = (f"{stored} AS stored", f"{not stored} AS probes")
    return replicated.selectExpr(
        "node", "xxhash64(block, i, j) AS tile", *side_exprs, "label"
    )


def _join_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    find_edges: Callable,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Run ``find_edges`` on each tile and return the edges (``a``, ``b``) with their ``jaccard`` similarity."""

    def join_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tile_batches = (
            batch.slice(start, end - start)
            for start, end in runs(batch["tile"].to_numpy())
        )
        edges = [
            edge
            for tile in tile_batches
            for edge in find_edges(tile, similarity.min_percent)
        ]
        return pa.RecordBatch.from_struct_array(pa.array(edges, _LINK))

    tiles_with_tokens = tiles.join(sets.drop("prefix"), "node")
    return map_group_batches(
        tiles_with_tokens, "tile", join_batch, "a BIGINT, b BIGINT, jaccard DOUBLE"
    )


def _find_tile_matches(
    tile: pa.RecordBatch, min_percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each build-side row index in a tile with its matching probe rows and their Jaccard similarities."""
    build_rows, probe_rows = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("stored", "probes")
    )
    if len(build_rows) and len(probe_rows):
        tokens, lengths = flatten_list_array(tile["tokens"])
        sets = np.split(tokens, lengths_to_offsets(lengths)[1:-1])
        sizes = tile["size"].to_numpy().astype(np.int64)
        for row, matches, overlaps in join_similar_sets(
            sets, sizes, build_rows, probe_rows, min_percent
        ):
            yield row, matches, overlaps / (sizes[row] + sizes[matches] - overlaps)


def _find_spanning_edges(
    tile: pa.RecordBatch, min_percent: int
) -> Iterator[tuple[int, int, float]]:
    """Yield a minimal set of edges connecting similar nodes that do not already share a ``label``."""
    nodes = tile["node"].to_pylist()
    labels = tile["label"].to_numpy().copy()
    for row, matches, jaccards in _find_tile_matches(tile, min_percent):
        label_differs = labels[matches] != labels[row]
        for match, jaccard in zip(
            matches[label_differs], jaccards[label_differs].tolist()
        ):
            if labels[match] != labels[row]:
                labels[labels == labels[match]] = labels[row]
                yield nodes[row], nodes[match], jaccard


def _find_all_edges(
    tile: pa.RecordBatch, min_percent: int
) -> Iterator[tuple[int, int, float]]:
    nodes = tile["node"].to_numpy()
    for row, matches, jaccards in _find_tile_matches(tile, min_percent):
        node = int(nodes[row])
        for neighbor, jaccard in zip(nodes[matches].tolist(), jaccards.tolist()):
            if neighbor != node:
                yield min(node, neighbor), max(node, neighbor), jaccard
