"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the lowest hash. This shrinks any graph, including
a long chain, by a constant expected factor, so the number of iterations is logarithmic and their cost
decreases geometrically.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.functions.sql import named_columns
from feedwright.operators.joins import lookup_join
from feedwright.workspace import materialize

MAX_EDGES_PER_TASK = 100_000


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an edge to another node.

    ``edges_df`` has the bigint columns ``a`` and ``b``. A component's label is one of its node ids.
    Contraction stops once the remaining edges are few enough to run union-find in a single task.
    """
    mappings = []
    edges_df = _normalize_edges(edges_df)
    while edges_df.count() > max_edges_per_task:
        mapping_df = _merge_into_neighbours(edges_df, seed=len(mappings))
        mappings.append(mapping_df)
        for endpoint in ("a", "b"):
            edges_df = lookup_join(
                edges_df, mapping_df.toDF(endpoint, "moved"), endpoint
            )
            edges_df = edges_df.drop(endpoint).withColumnRenamed("moved", endpoint)
        edges_df = _normalize_edges(edges_df)

    labels_df = edges_df.coalesce(1).mapInArrow(
        _union_find, "node BIGINT, component BIGINT"
    )
    for mapping_df in reversed(mappings):
        labels_df = lookup_join(
            mapping_df, materialize(labels_df).toDF("target", "component"), "target"
        )
        labels_df = labels_df.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized_df.distinct())


def _merge_into_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_expr(node: str) -> str:
        return f"xxhash64({seed}, {node})"

    min_hash_endpoint = f"IF({hash_expr('a')} < {hash_expr('b')}, a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS option"
    )
    return materialize(
        candidates_df.groupBy("node").agg(
            *named_columns(target=f"min_by(option, {hash_expr('option')})")
        )
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    columns = {"node": list(parent), "component": [find_root(node) for node in parent]}
    yield pa.RecordBatch.from_pydict(
        {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
    )
