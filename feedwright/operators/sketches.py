"""Approximate aggregations using fixed-size sketches that can be merged across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, literal, named_columns

# Number of sketches remaining after each merge stage. Limits fan-in to 64 for up to 262,144 partitions.
MERGE_STAGES = (4096, 64)


def find_frequent_values(
    df: DataFrame, column: str, min_support: float, stages: Sequence[int] = MERGE_STAGES
) -> DataFrame:
    """Find values whose estimated fraction of all rows is at least ``min_support``, in a single pass.

    Returns ``value``, ``count_est`` and the exact ``total``. The frequent-items sketch has an error of at
    most ``3.5 * total / num_counters``, which here is under a fifth of ``min_support * total``. Sketches
    are merged by tree aggregation through ``stages``, so no task receives one from every partition.
    """
    num_counters = max(2000, math.ceil(20 / min_support))
    agg_exprs = named_columns(
        sketch=f"approx_top_k_accumulate(value, {num_counters})", total="count(*)"
    )
    stage_df = df.selectExpr(
        f"{identifier(column)} AS value", "spark_partition_id() AS part"
    )
    for num_sketches in stages:
        stage_df = stage_df.groupBy(
            *named_columns(part=f"part % {int(num_sketches)}")
        ).agg(*agg_exprs)
        agg_exprs = named_columns(
            sketch=f"approx_top_k_combine(sketch, {num_counters})", total="sum(total)"
        )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(1.25 / min_support)})"
    return (
        stage_df.groupBy(*named_columns(part="part % 1"))
        .agg(*agg_exprs)
        .selectExpr(f"inline({top_k_expr}) AS (value, count_est)", "total")
        .filter(f"count_est >= total * {literal(float(min_support))}")
    )
