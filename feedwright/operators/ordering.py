"""Per-group ranking, sampling and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.numbers import uniform
from feedwright.functions.sql import identifier, named_columns
from feedwright.operators.joins import null_safe_join_condition, get_shuffle_partitions
from feedwright.workspace import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    ``extra_aggs`` defines additional aggregates over all rows of a key. Each task shuffles one row per key.
    """
    value_columns = [identifier(name) for name in df.columns if name not in keys]
    latest_expr = (
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
    )
    grouped = df.groupBy(*map(identifier, keys)).agg(
        *named_columns(_best=latest_expr, **extra_aggs)
    )
    columns = (
        identifier(name) if name in keys else f"_best.{identifier(name)}"
        for name in df.columns
    )
    return grouped.selectExpr(*columns, *map(identifier, extra_aggs))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by an ``ORDER BY`` clause, with their ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only its top rows.
    Larger limits are first applied per shard, so no single task has to sort an entire group.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        shard_rank = f"row_number() OVER (PARTITION BY {_format_column_list(keys)}, _shard ORDER BY {order_by}) AS _rank"
        sharded = df.selectExpr(
            "*", f"pmod(spark_partition_id(), {get_shuffle_partitions(df)}) AS _shard"
        )
        df = (
            sharded.selectExpr("*", shard_rank)
            .filter(f"_rank <= {int(limit)}")
            .drop("_shard", "_rank")
        )
    position = f"row_number() OVER (PARTITION BY {_format_column_list(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{position} AS position").filter(
        f"position <= {int(limit)}"
    )


def sample_per_group(
    df: DataFrame, key: str, row_id: str, size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per group, adding their ``slot`` and the group's ``population``.

    The sample is deterministic given ``seed`` and the unique ``row_id``. Each task shuffles only its
    candidate rows and partial counts, at the cost of computing ``df`` twice.
    """
    id_column = identifier(row_id)
    sampled = top_per_group(
        df, [key], f"{uniform(id_column, seed)}, {id_column}", size
    ).alias("drawn")
    group_sizes = (
        df.groupBy(identifier(key))
        .agg(*named_columns(population="count(*)"))
        .alias("sizes")
    )
    return sampled.join(
        group_sizes, null_safe_join_condition("drawn", "sizes", [key])
    ).selectExpr(
        *(f"drawn.{identifier(name)}" for name in df.columns),
        "position AS slot",
        "population",
    )


def running_total(
    df: DataFrame, key: str, order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add each group's ``running`` sum of ``weight`` in ``order_by`` order, and its ``total``.

    Rows are range-partitioned evenly. Each partition's cumulative sum is computed independently, then
    offset by the sum of the preceding partitions. With the default weight, this numbers the rows.
    """
    key_column = identifier(key)
    repartitioned = df.repartitionByRange(key_column, *map(identifier, order_by))
    with_partition_id = materialize(
        repartitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )
    offsets = (
        with_partition_id.groupBy(key_column, "_slice")
        .agg(*named_columns(weight=f"sum({weight})"))
        .selectExpr(
            key_column,
            "_slice",
            f"sum(weight) OVER (PARTITION BY {key_column} ORDER BY _slice) - weight AS _before",
            f"sum(weight) OVER (PARTITION BY {key_column}) AS total",
        )
    )
    window = f"PARTITION BY {key_column}, _slice ORDER BY {_format_column_list(order_by)} ROWS UNBOUNDED PRECEDING"
    local_sums = with_partition_id.selectExpr(
        "*", f"sum({weight}) OVER ({window}) AS _within"
    )
    return (
        local_sums.alias("within")
        .join(
            offsets.alias("shifts"),
            null_safe_join_condition("within", "shifts", [key, "_slice"]),
        )
        .selectExpr(
            *(f"within.{identifier(name)}" for name in df.columns),
            "_before + _within AS running",
            "shifts.total",
        )
    )


def lower_median(
    df: DataFrame, key: str, column: str, weight: str, output_column: str
) -> DataFrame:
    """Return each group's exact lower median (position ``ceil(n / 2)``), counting each row ``weight`` times."""
    counts = df.groupBy(key, column).agg(*named_columns(weight=f"sum({weight})"))
    return (
        running_total(counts, key, [column], "weight")
        .filter("2 * running >= total AND 2 * (running - weight) < total")
        .selectExpr(
            identifier(key), f"{identifier(column)} AS {identifier(output_column)}"
        )
    )


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(identifier, names))
