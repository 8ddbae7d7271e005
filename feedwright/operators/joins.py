"""Lookup joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from feedwright.functions.sql import identifier, is_in
from feedwright.operators.sketches import find_frequent_values

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_FRACTION = 0.002


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``keys`` for joining two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{identifier(k)} <=> {right_alias}.{identifier(k)}"
            for k in keys
        )
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    match_nulls: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``key``, adding the lookup's non-key columns.

    Unmatched keys yield nulls, and duplicate lookup keys produce one row per match.

    The lookup is broadcast if its estimated size is small enough. Otherwise both sides are shuffled
    and hot keys are salted: their rows are spread across tasks and the matching lookup rows are
    replicated. A size estimate would go stale in a stream, so Spark decides per micro-batch whether
    to broadcast, and hot keys are taken from ``typical_rows``.

    Size estimation evaluates ``lookup``, so checkpoint it if it is expensive. Hot key detection evaluates
    ``rows``, or the cheaper ``typical_rows`` if provided; it affects performance but never the result.
    """
    join_key = identifier(key)
    condition = f"rows.{join_key} {'<=>' if match_nulls else '='} lookup.{join_key}"
    output_columns = [f"rows.{identifier(column)}" for column in rows.columns]
    output_columns += [
        f"lookup.{identifier(column)}" for column in lookup.columns if column != key
    ]

    sample_df = rows if typical_rows is None else typical_rows
    should_broadcast = (
        not rows.isStreaming and size_in_bytes(lookup) <= max_broadcast_bytes
    )
    if (
        not should_broadcast
        and not sample_df.isStreaming
        and (hot_keys := find_hot_keys(sample_df, key))
    ):
        num_salts = get_shuffle_partitions(rows)
        # Salt by partition ID: it is stable across task retries and spreads even identical rows.
        salt = f"IF({is_in(join_key, hot_keys)}, pmod(spark_partition_id(), {num_salts}), 0)"
        rows = rows.selectExpr("*", f"{salt} AS _salt")
        lookup = lookup.selectExpr(
            "*",
            f"explode(sequence(0, IF({is_in(join_key, hot_keys)}, {num_salts - 1}, 0))) AS _salt",
        )
        condition += " AND rows._salt = lookup._salt"
    if not rows.isStreaming:
        # Without a hint, Spark picks the join strategy by file size, which can be 1% of the uncompressed size.
        lookup = lookup.hint("broadcast" if should_broadcast else "merge")
    return (
        rows.alias("rows")
        .join(lookup.alias("lookup"), expr(condition), "left")
        .selectExpr(*output_columns)
    )


def find_hot_keys(
    df: DataFrame, key: str, min_fraction: float = HOT_KEY_FRACTION
) -> list:
    """Return the values of ``key``, including null, that occur in roughly ``min_fraction`` of the rows or more.

    There are at most ``1 / min_fraction`` of them, so they are safe to collect to the driver.
    """
    return [row.value for row in find_frequent_values(df, key, min_fraction).collect()]


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of ``df``, including per-row and per-value overhead."""
    sizes = [f"{64 + 16 * len(df.schema)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(f"coalesce(octet_length({identifier(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(
                f"8L * coalesce(octet_length(to_json({identifier(field.name)})), 0)"
            )
    return df.selectExpr(f"coalesce(sum({' + '.join(sizes)}), 0)").first()[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
