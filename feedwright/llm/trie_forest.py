"""Build a distributed trie from the longest common prefixes (LCPs) of adjacent sorted sequences.

In sorted order, a node's members form a contiguous run whose LCPs are all at least the node's depth. Each task
processes the edges between adjacent sequences in its block in descending LCP order, merging their endpoints with
union-find. A component formed at a given depth is a branching node, and nodes between branching nodes have one child.

Only nodes on the paths of a block's first and last sequences are *open*, meaning they can have members in other
blocks. All other nodes are final. Their totals are aggregated into those two paths, which contracts the block to a
few weighted sequences. The same step then merges the contracted blocks, level by level, until one block remains.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.llm.corpus import DIGEST_BYTES
from feedwright.llm.suffix_sort import common_prefix
from feedwright.operators.joins import lookup_join, get_shuffle_partitions
from feedwright.workspace import materialize

SEQUENCES_PER_BLOCK = 32_768
_ROWS_PER_BATCH = 20_000

# ``path`` holds the concatenated symbols, ``lengths`` their weights, and ``start`` the depth of the first symbol.
# The other fields are partial aggregates for the path's last node: member count, minimum member, child count,
# and the forks and savings of its descendants.
_SEQUENCE_TYPE = pa.struct(
    {"path": pa.binary(), "lengths": pa.list_(pa.int32())}
    | dict.fromkeys(
        ("start", "members", "least", "children", "forks", "saved"), pa.int64()
    )
)
# A node emitted while its parent is still open has the parent's id in ``parent`` instead of a ``parent_least``.
_NODE_TYPE = pa.struct(
    {"node": pa.binary()}
    | dict.fromkeys(
        ("depth", "members", "least", "children", "forks", "saved", "parent_least"),
        pa.int64(),
    )
    | {"parent": pa.binary()}
)
_LEVEL_SCHEMA = pa.schema({"final": _NODE_TYPE, "open": _SEQUENCE_TYPE})


def trie_nodes(
    sequences: DataFrame, max_symbols: int, block_sequences: int = SEQUENCES_PER_BLOCK
) -> DataFrame:
    """Return one row per trie node. ``sequences`` must be materialized and have the ``_SEQUENCE_TYPE`` columns.

    Each distinct first symbol is a root. A row has the ``node`` id (the digest of its path), its ``depth``, its
    ``members`` and ``children`` counts, its minimum member (``least``) and that of its parent (``parent_least``).
    Summed over the nodes of its subtree, ``forks`` is the number of children beyond the first, and ``saved`` is
    the weight of all members but the first.
    """
    if block_sequences < 8 * max_symbols:
        raise ValueError(
            "Contraction shrinks a block only if it has far more sequences than a path has symbols"
        )
    levels = []
    num_partitions = get_shuffle_partitions(sequences)
    sequence_count = sequences.count()
    while True:
        is_last = sequence_count <= block_sequences and bool(levels)
        num_partitions = max(
            1 if levels else num_partitions, math.ceil(sequence_count / block_sequences)
        )
        partitioned = (
            sequences.repartition(1)
            if is_last
            else sequences.repartitionByRange(num_partitions, "path", "least")
        )
        ordered = partitioned.sortWithinPartitions("path", "least").select(
            *_SEQUENCE_TYPE.names
        )
        build_forests = partial(
            _build_block_forests, block_sequences=block_sequences, is_last=is_last
        )
        level = materialize(
            ordered.mapInArrow(build_forests, from_arrow_schema(_LEVEL_SCHEMA))
        )
        levels.append(level.where("final.depth IS NOT NULL").select("final.*"))
        if is_last:
            break
        sequences = level.where("open.members IS NOT NULL").select("open.*")
        sequence_count = sequences.count()

    parent_lookup = reduce(DataFrame.union, levels[1:]).selectExpr(
        "hex(node) AS parent", "least AS merged_least"
    )
    nodes = reduce(DataFrame.union, levels).selectExpr(
        "* EXCEPT (parent)", "hex(parent) AS parent"
    )
    resolved_nodes = lookup_join(
        nodes.where("parent IS NOT NULL"), parent_lookup, "parent"
    )
    resolved_nodes = resolved_nodes.drop("parent_least").withColumnRenamed(
        "merged_least", "parent_least"
    )
    return nodes.where("parent IS NULL").unionByName(resolved_nodes).drop("parent")


@dataclass(slots=True)
class _Top:
    """A component's current subtree root. ``waiting`` buffers child rows whose ``parent_least`` is unresolved."""

    path: bytes
    lengths: list[int]
    start: int
    members: int = 0
    least: int | None = None
    children: int = 0
    forks: int = 0
    saved: int = 0
    is_open: bool = False
    waiting: list[tuple] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.path) // DIGEST_BYTES

    def ancestor(self, depth: int) -> "_Top":
        return _Top(
            self.path[: depth * DIGEST_BYTES],
            self.lengths,
            self.start,
            is_open=self.is_open,
        )

    def absorb(self, other: "_Top") -> "_Top":
        if other.members and (not self.members or other.least < self.least):
            self.least = other.least
        self.members += other.members
        self.children += other.children
        self.forks += other.forks
        self.saved += other.saved
        self.is_open |= other.is_open
        self.waiting += other.waiting
        return self


def _build_block_forests(
    batches: Iterator[pa.RecordBatch], block_sequences: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    nodes = (
        _Top(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for _, block in groupby(
        enumerate(nodes), key=lambda indexed_node: indexed_node[0] // block_sequences
    ):
        yield from _Forest([node for _, node in block], is_last).grow()


class _Forest:
    """The union-find components of one sorted block, keyed by the index of their representative."""

    def __init__(self, nodes: list[_Top], is_only_block: bool):
        nodes[0].is_open = nodes[-1].is_open = not is_only_block
        self._lcps = [
            common_prefix(a.path, b.path) // DIGEST_BYTES
            for a, b in zip(nodes, nodes[1:])
        ]
        self._tops = dict(enumerate(nodes))
        self._leaders = list(range(len(nodes)))
        self._final: list[tuple] = []
        self._open: list[tuple] = []

    def grow(self) -> Iterator[pa.RecordBatch]:
        sorted_edges = sorted(
            range(len(self._lcps)), key=self._lcps.__getitem__, reverse=True
        )
        for depth, edges in groupby(sorted_edges, key=self._lcps.__getitem__):
            for leader, subtrees in self._unite(list(edges)).items():
                branch = self._tops[leader] = subtrees[0].ancestor(depth)
                for subtree in subtrees:
                    branch.absorb(self._lift(subtree, depth))
                    if len(self._final) >= _ROWS_PER_BATCH:
                        yield self._take_rows()
        (root,) = self._tops.values()
        self._final += [(*row, None, None) for row in self._lift(root, 0).waiting]
        yield self._take_rows()

    def _unite(self, edges: list[int]) -> dict[int, list[_Top]]:
        """Union the endpoints of each edge and return their subtree roots, grouped by new representative."""
        old_leaders = {
            self._find(endpoint) for edge in edges for endpoint in (edge, edge + 1)
        }
        for edge in edges:
            self._leaders[self._find(edge + 1)] = self._find(edge)
        subtrees_by_leader = defaultdict(list)
        for old_leader in old_leaders:
            subtrees_by_leader[self._find(old_leader)].append(
                self._tops.pop(old_leader)
            )
        return subtrees_by_leader

    def _find(self, item: int) -> int:
        leaders = self._leaders
        while leaders[item] != item:
            leaders[item] = leaders[leaders[item]]
            item = leaders[item]
        return item

    def _lift(self, node: _Top, depth: int) -> _Top:
        """Roll ``node`` up to its ancestor at ``depth``. Deeper nodes can gain no more members from this block."""
        while node.depth > depth:
            node_id = hashlib.sha256(node.path).digest()[:DIGEST_BYTES]
            parent = node.ancestor(node.depth - 1)
            if node.is_open:
                self._final += [(*row, None, node_id) for row in node.waiting]
                if node.members:
                    totals = (
                        node.members,
                        node.least,
                        node.children,
                        node.forks,
                        node.saved,
                    )
                    self._open.append(
                        (node.path, node.lengths[: node.depth], node.start, *totals)
                    )
            else:
                self._final += [(*row, node.least, None) for row in node.waiting]
                parent.members, parent.least, parent.children = (
                    node.members,
                    node.least,
                    1,
                )
                parent.forks = node.forks + max(node.children - 1, 0)
                parent.saved = (
                    node.saved + (node.members - 1) * node.lengths[node.depth - 1]
                )
                totals = (
                    node.members,
                    node.least,
                    node.children,
                    parent.forks,
                    parent.saved,
                )
                parent.waiting = [(node_id, node.start + node.depth - 1, *totals)]
            node = parent
        return node

    def _take_rows(self) -> pa.RecordBatch:
        final_rows, open_rows = self._final, self._open
        self._final, self._open = [], []
        columns = [
            final_rows + [None] * len(open_rows),
            [None] * len(final_rows) + open_rows,
        ]
        return pa.record_batch(
            [
                pa.array(rows, data_type)
                for rows, data_type in zip(columns, _LEVEL_SCHEMA.types)
            ],
            _LEVEL_SCHEMA,
        )
