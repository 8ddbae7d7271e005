"""Detect gaps and duplicates in integer sequences, such as topic partition offsets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, named_columns

# Merge ranges within blocks of 2**26 values, then 2**46, then globally, so that no window partition
# exceeds 2**20 rows.
_BLOCK_KEY_EXPRS = ("shiftright(lowest, 26)", "shiftright(lowest, 46)", "0")


def find_gaps(
    df: DataFrame,
    key: str,
    column: str,
    count_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Summarize each group's non-null integers and the gaps between them.

    Returns ``row_count``, ``distinct_count``, ``lowest``, ``highest``, ``gap_count`` and
    ``longest_gap``. Each entry in ``count_conditions`` adds a named count of the distinct values matching
    its SQL condition. Each block of 64 consecutive values is packed into a bitmask before the shuffle.
    """
    group_key = identifier(key)
    value = f"CAST({identifier(column)} AS BIGINT)"
    bit = f"shiftleft(1L, CAST({value} & 63 AS INT))"
    counts = {
        name: f"CAST(bit_count(bit_or(IF({condition}, {bit}, 0L))) AS BIGINT)"
        for name, condition in {
            "distinct_count": "TRUE",
            **(count_conditions or {}),
        }.items()
    }
    bitmask_stats = df.groupBy(
        group_key, *named_columns(word=f"shiftright({value}, 6)")
    ).agg(
        *named_columns(
            lowest=f"min({value})",
            highest=f"max({value})",
            holes=f"array_remove(split(trim(TRAILING '0' FROM bin(bit_or({bit}))), '1'), '')",
            row_count="count(*)",
            **counts,
        )
    )
    ranges = bitmask_stats.selectExpr(
        "*",
        "CAST(size(holes) AS BIGINT) AS gap_count",
        "CAST(coalesce(length(array_max(holes)), 0) AS BIGINT) AS longest_gap",
    )
    gap = f"lowest - 1 - lag(highest) OVER (PARTITION BY {group_key}, block ORDER BY lowest)"
    merge_aggs = named_columns(
        lowest="min(lowest)",
        highest="max(highest)",
        gap_count="sum(gap_count) + count_if(gap > 0)",
        longest_gap="max(greatest(longest_gap, gap))",
        **{name: f"sum({identifier(name)})" for name in ["row_count", *counts]},
    )
    for block_key in _BLOCK_KEY_EXPRS:
        blocks = ranges.selectExpr("*", f"{block_key} AS block").selectExpr(
            "*", f"{gap} AS gap"
        )
        ranges = blocks.groupBy(group_key, "block").agg(*merge_aggs).drop("block")
    return ranges
