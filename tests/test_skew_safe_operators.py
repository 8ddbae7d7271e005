"""Tests for the code paths used on large or skewed data, triggered here with low thresholds."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from feedwright.operators import joins, ordering
from feedwright.operators.components import connected_components
from feedwright.operators.gaps import find_gaps
from feedwright.operators.sketches import find_frequent_values
from feedwright.plans.messages import duckdb_sql, reports
from feedwright.sources.tables import read_landing
from tests.support import (
    assert_same_rows,
    in_order,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_lookup_join_matches_left_join_with_and_without_broadcast(
    frame, no_automatic_broadcast, limit, match_nulls
):
    keys = ["hot"] * 900 + [None] * 300 + [f"k{i}" for i in range(1500)]
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("k7", 4),
        ("k7", 4),
        ("unused", 5),
    ]
    df = frame("k STRING", keys).repartition(8)
    joined_df = joins.lookup_join(
        df, frame("k STRING, v INT", lookup_rows), "k", match_nulls, limit
    )

    def get_expected_values(key):
        return [
            v for k, v in lookup_rows if k == key and (match_nulls or key is not None)
        ] or [None]

    assert collect_sorted_rows(joined_df) == in_order(
        [(key, v) for key in keys for v in get_expected_values(key)]
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (limit > 0)


@pytest.mark.parametrize("typical", [[], ["rare"], ["hot", None, "absent"]])
def test_inaccurate_hot_key_sample_does_not_change_join_result(
    frame, no_automatic_broadcast, typical
):
    df = frame("k STRING", ["hot"] * 50 + ["rare", None])
    lookup_df = frame("k STRING, v INT", [("hot", 1), ("rare", 2)])
    joined_df = joins.lookup_join(
        df,
        lookup_df,
        "k",
        max_broadcast_bytes=0,
        typical_rows=frame("k STRING", typical),
    )
    assert collect_sorted_rows(joined_df) == in_order(
        [("hot", 1)] * 50 + [("rare", 2), (None, None)]
    )


def test_oversized_lookup_is_not_broadcast_despite_small_size_estimate(spark):
    lookup_df = spark.range(100).selectExpr("id", "1 AS v")
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(spark.range(10), lookup_df, "id", max_broadcast_bytes=9)
    )


@pytest.mark.parametrize(
    "value",
    ["1Y", "1.5", "TRUE", "DATE '2024-01-01'", "TIMESTAMP_NTZ '2024-03-10 02:30:00'"],
)
def test_find_hot_keys_supports_atomic_types(spark, value):
    df = spark.range(10, numPartitions=3).selectExpr(f"{value} AS k")
    assert joins.find_hot_keys(df, "k") == [df.first().k]


def test_multi_stage_sketch_merge_preserves_hot_keys(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN NULL WHEN id < 3000 THEN -2 ELSE id END AS k"
    df = spark.range(300_000, numPartitions=64).selectExpr(key_expr)
    frequent_df = find_frequent_values(df, "k", 0.005, stages=(16, 4))
    exact_counts = dict(
        collect_sorted_rows(df.groupBy("k").count().filter("count > 1"))
    )
    assert (
        "SinglePartition" not in get_physical_plan(frequent_df)
        and len(re.findall(r"\bExchange ", get_physical_plan(frequent_df))) == 3
    )
    estimated_counts = {
        value: count
        for value, count, total in collect_sorted_rows(frequent_df)
        if total == 300_000
    }
    assert (
        estimated_counts == pytest.approx(exact_counts, abs=300)
        and len(exact_counts) == 3
    )
    assert joins.find_hot_keys(df.filter("id < 0"), "k") == []


def test_identical_hot_key_rows_are_distributed_across_tasks(
    spark, frame, no_automatic_broadcast
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(8000, numPartitions=8).selectExpr("'hot' AS k")
        joined_df = joins.lookup_join(
            df, frame("k STRING, v INT", [("hot", 1)]), "k", max_broadcast_bytes=0
        )
        rows_per_task = Counter(
            collect_sorted_rows(joined_df.selectExpr("spark_partition_id()"))
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows_per_task.total() == 8000 and max(rows_per_task.values()) <= 3000


def test_size_in_bytes_includes_long_and_nested_values(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "array(repeat('y', 1000)) AS nested"
    )
    assert joins.size_in_bytes(wide_df) > 20_000
    assert joins.size_in_bytes(wide_df.limit(0)) == 0


def test_latest_per_key_returns_one_full_row_and_ranks_nulls_last(frame):
    rows = [
        ("a", None, 9, "null time"),
        ("a", 1, 1, "tie"),
        ("a", 1, 2, None),
        (None, None, 1, "alone"),
    ]
    latest_df = ordering.get_latest_per_key(
        frame("k STRING, t INT, id INT, v STRING", rows),
        ["k"],
        ["t", "id"],
        n="count(*)",
    )
    assert collect_sorted_rows(latest_df) == [
        ("a", 1, 2, None, 3),
        (None, None, 1, "alone", 1),
    ]


def test_running_totals_and_medians_are_correct_across_partitions(spark, frame):
    rng = random.Random(5)
    group_sizes = {"hot": 900, None: 70, "one": 1}
    rows = [
        (key, value, rng.randint(1, 9))
        for key, size in group_sizes.items()
        for value in range(size)
    ]
    df = frame("k STRING, v INT, w INT", rng.sample(rows, len(rows)))
    expected_totals, expected_medians = [], []
    for key, group in itertools.groupby(rows, lambda row: row[0]):
        group = list(group)
        running_totals = list(itertools.accumulate(row[2] for row in group))
        expected_totals += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group, running_totals)
        ]
        expanded_values = [value for _, value, weight in group for _ in range(weight)]
        expected_medians.append((key, expanded_values[(len(expanded_values) - 1) // 2]))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert collect_sorted_rows(
            ordering.running_total(df, "k", ["v"], "w")
        ) == in_order(expected_totals)
        assert collect_sorted_rows(
            ordering.lower_median(df, "k", "v", "w", "median")
        ) == in_order(expected_medians)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_gaps_match_brute_force_across_all_block_boundaries(frame):
    rng = random.Random(2)
    centres = [0, 2**26, -(2**26), 2**46, 2**60]
    groups = {
        g: [
            c + rng.randint(-spread, spread)
            for c in rng.sample(centres, 1 + g % 3)
            for _ in range(1 + g)
        ]
        for g, spread in zip(range(90), itertools.cycle([1, 5, 40, 300]))
    }
    expected = []
    for g, numbers in groups.items():
        distinct = sorted(set(numbers))
        gaps = [b - a - 1 for a, b in itertools.pairwise(distinct) if b - a > 1]
        even_count = sum(number % 2 == 0 for number in distinct)
        counts = len(numbers), len(distinct), even_count
        expected.append(
            (g, distinct[0], distinct[-1], len(gaps), max(gaps, default=0), *counts)
        )
    df = frame(
        "g INT, n BIGINT", [(g, n) for g, numbers in groups.items() for n in numbers]
    )
    assert collect_sorted_rows(
        find_gaps(df, "g", "n", {"even": "n % 2 = 0"})
    ) == in_order(expected)


def test_connected_components_handles_chain_star_and_small_components(frame):
    chain_nodes = list(range(-100, 200))
    star_edges = [(1000, 1001 + i) for i in range(150)]
    small_component_edges = [
        (5000, 5001),
        (5002, 5001),
        (2**62, 6000),
        (7000, 7000),
        (8000, None),
    ]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        *small_component_edges,
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(frame("a BIGINT, b BIGINT", edges), max_edges_per_task=40)
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain_nodes,
        list(range(1000, 1151)),
        [5000, 5001, 5002],
        [6000, 2**62],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_identity_groups_match_duckdb_with_graph_contraction(spark, datasets):
    groups_df = reports.find_identity_groups(
        read_landing(spark, datasets["sample"], "topic_messages"), max_edges_per_task=3
    )
    assert_same_rows(groups_df, run_sql(duckdb_sql.IDENTITY_GROUPS, datasets["sample"]))
