"""Deterministic range partitioning of documents into ordered, evenly sized shards.

Spark's built-in range partitioning resamples its boundaries for each action and balances rows rather than bytes.
Here the boundaries come from a running total of row sizes. Only one short key per shard is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedwright.functions.sql import named_columns
from feedwright.operators.ordering import running_total
from feedwright.workspace import materialize, temporary_workspaces

ROW_BYTES = 64

# Binary sort key: id (nulls first), then a hash of the text. The sign bit is flipped so negative ids sort correctly.
_SORTABLE_ID_EXPR = (
    "coalesce('01' || lpad(hex(doc_id ^ shiftleft(1L, 63)), 16, '0'), repeat('0', 18))"
)
_SORT_KEY_EXPR = (
    f"unhex({_SORTABLE_ID_EXPR} || lpad(hex(xxhash64(text)), 16, '0')) AS place"
)
_SORT_KEY_BYTES = 17


def assign_ordered_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a zero-based ``shard`` to the output of ``corpus.select_texts``, with one partition per shard.

    Rows are ordered by ``doc_id``. Row order and shard assignment depend only on the data. Excluding its last row,
    a shard holds at most ``shard_bytes``, counting ``ROW_BYTES`` of overhead per row. Only exact duplicates (same id
    and text) can make it larger, because they always go to the same shard.
    """
    boundaries = _compute_shard_boundaries(docs, shard_bytes)
    packed_boundaries = lit(b"".join(boundaries))
    sharded_docs = docs.selectExpr("doc_id", "text", _SORT_KEY_EXPR, "0 AS shard")
    # Binary search over the boundaries, with one projection per step.
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_shard = col("shard") + 2**bit
        boundary = packed_boundaries.substr(
            (candidate_shard - 1) * _SORT_KEY_BYTES + 1, lit(_SORT_KEY_BYTES)
        )
        reaches_boundary = (candidate_shard <= len(boundaries)) & (
            boundary <= col("place")
        )
        sharded_docs = sharded_docs.withColumn(
            "shard", when(reaches_boundary, candidate_shard).otherwise(col("shard"))
        )
    return (
        sharded_docs.repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("place")
        .drop("place")
    )


def _compute_shard_boundaries(docs: DataFrame, shard_bytes: int) -> list[bytes]:
    """Return the minimum sort key of every shard except the first."""
    with temporary_workspaces():
        sizes = materialize(
            docs.selectExpr(
                "0 AS corpus",
                _SORT_KEY_EXPR,
                f"octet_length(text) + {ROW_BYTES}L AS bytes",
            )
        )
        total_bytes = sizes.selectExpr("coalesce(sum(bytes), 0)").first()[0]
        if total_bytes <= shard_bytes:
            return []
        target_bytes = total_bytes // (total_bytes // shard_bytes + 1) + 1
        shards = running_total(sizes, "corpus", ["place"], "bytes").groupBy(
            *named_columns(n=f"(running - bytes) DIV {target_bytes}")
        )
        return sorted(
            {
                bytes(row.first)
                for row in shards.agg(*named_columns(first="min(place)")).collect()
            }
        )[1:]
