"""Jaccard similarity join of sorted token sets within a single task, using a prefix tree.

The sets are indexed in a path-compressed trie. All probes traverse it together, so the overlap with a
shared prefix is computed once for all sets below it. A probe is pruned from a subtree as soon as the
remaining tokens, in the probe or in the subtree, are too few to reach the similarity threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from feedwright.llm.batches import lengths_to_offsets

# Split long edges, since the pruning bounds are only checked at nodes.
_MAX_EDGE_LENGTH = 512


@dataclass
class _Node:
    edge: np.ndarray
    least_size: int
    most_remaining: int
    ends: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


def join_similar_sets(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set id, matching probe ids, overlap counts)`` for each set in ``build_ids`` that has a match.

    ``build_ids`` and ``probe_ids`` are indices into ``sets``. Each set must be non-empty and sorted ascending.
    A set may omit tokens that appear in no other set, but ``sizes`` must still count them.
    """
    tokens, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    ranked_sets = np.split(
        ranks, lengths_to_offsets([len(token_set) for token_set in sets])[1:-1]
    )
    lengths = [len(ranked_sets[i]) for i in probe_ids]
    column = np.repeat(np.arange(len(probe_ids)), lengths)
    row = np.concatenate([ranked_sets[i] for i in probe_ids])
    membership = np.zeros((len(tokens), len(probe_ids)), bool)
    membership[row, column] = True
    probe_token_keys = column * len(tokens) + row
    probe_ends = np.cumsum(lengths)
    probe_sizes = sizes[probe_ids]

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: np.ndarray | int
    ) -> np.ndarray:
        return (100 + min_percent) * overlap >= min_percent * (
            probe_sizes[active] + size
        )

    stack = [
        (root, np.arange(len(probe_ids)), 0)
        for root in _build_trie(ranked_sets, sizes, build_ids)
    ]
    while stack:
        node, active, overlap = stack.pop()
        overlap = overlap + membership[node.edge][:, active].sum(axis=0)
        for set_id in node.ends:
            if (matches := meets_threshold(overlap, active, sizes[set_id])).any():
                yield set_id, probe_ids[active[matches]], overlap[matches]
        if node.children:
            remaining = probe_ends[active] - np.searchsorted(
                probe_token_keys, active * len(tokens) + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(remaining, node.most_remaining)
            can_match = meets_threshold(
                max_overlap, active, np.maximum(node.least_size, max_overlap)
            )
            if can_match.any():
                stack += [
                    (child, active[can_match], overlap[can_match])
                    for child in node.children
                ]


def _build_trie(
    sets: list[np.ndarray], sizes: np.ndarray, build_ids: np.ndarray
) -> list[_Node]:
    """Build the trie and return its top-level nodes.

    The longest common prefix of a sorted group of sets is that of its first and last set.
    """
    roots: list[_Node] = []
    stack = [
        (
            roots,
            sorted(build_ids.tolist(), key=lambda i: sets[i].astype(">u4").tobytes()),
            0,
        )
    ]
    while stack:
        siblings, subtree_ids, depth = stack.pop()
        for _, branch in groupby(subtree_ids, key=lambda i: sets[i][depth]):
            set_ids = list(branch)
            first, last = (
                sets[i][depth : depth + _MAX_EDGE_LENGTH]
                for i in (set_ids[0], set_ids[-1])
            )
            min_length = min(len(first), len(last))
            end = depth + int(
                np.argmin(np.append(first[:min_length] == last[:min_length], False))
            )
            node = _Node(
                first[: end - depth],
                sizes[set_ids].min(),
                max(len(sets[i]) for i in set_ids) - end,
            )
            node.ends = [i for i in set_ids if len(sets[i]) == end]
            siblings.append(node)
            stack.append((node.children, set_ids[len(node.ends) :], end))
    return roots
