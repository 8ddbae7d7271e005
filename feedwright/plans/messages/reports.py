"""Reports on raw messages captured from a topic."""

from pyspark.sql import DataFrame

from feedwright.functions.numbers import is_finite
from feedwright.functions.sql import named_columns
from feedwright.operators.components import MAX_EDGES_PER_TASK, connected_components
from feedwright.operators.gaps import find_gaps
from feedwright.operators.joins import lookup_join
from feedwright.plans.messages.decoding import (
    MESSAGE_ID_COLUMNS,
    decode,
    with_amount_value,
)
from feedwright.plans.profiles.reports import get_latest_profiles
from feedwright.workspace import materialize


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count missing offsets, redeliveries, tombstones and undecodable messages per topic partition."""
    count_conditions = {
        "deletions": "is_deletion",
        "undecodable": "NOT is_deletion AND NOT is_readable",
    }
    return find_gaps(
        decode(messages), "partition_no", "msg_offset", count_conditions
    ).selectExpr(
        "partition_no",
        "distinct_count AS message_count",
        "row_count - distinct_count AS redeliveries",
        "lowest AS first_offset",
        "highest AS last_offset",
        "gap_count",
        "highest - lowest - (distinct_count - 1) AS missing_offsets",
        "longest_gap",
        *count_conditions,
    )


def compute_spend_by_city(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute deduplicated payment counts, payer counts and total spend by the city in each payer's latest profile.

    Payments are pre-aggregated by user, so both sides of the join have one row per user.
    """
    user_totals = (
        with_amount_value(decode(messages).filter("action = 'pay'"))
        .filter(is_finite("amount_value"))
        .select(*MESSAGE_ID_COLUMNS, "user_id", "amount_value")
        .distinct()
        .groupBy("user_id")
        .agg(*named_columns(payments="count(*)", amount="sum(amount_value)"))
    )
    return (
        user_totals.join(
            get_latest_profiles(profiles, "address.city"), "user_id", "left"
        )
        .groupBy("city")
        .agg(
            *named_columns(
                payment_count="sum(payments)",
                payer_count="count(user_id)",
                total_amount="sum(amount)",
            )
        )
    )


def find_identity_groups(
    messages: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Group users into connected components based on shared message keys.

    Each user of a key is linked only to that key's minimum user id (the ``anchor``), so the
    edge count is linear in the number of users per key. Single-user keys produce no edges.
    """
    user_devices = materialize(
        decode(messages)
        .filter("user_id IS NOT NULL")
        .selectExpr("user_id", "nullif(message_key, '') AS device")
        .distinct()
    )
    devices = materialize(
        user_devices.filter("device IS NOT NULL")
        .groupBy("device")
        .agg(*named_columns(anchor="min(user_id)", users="count(*)"))
    )
    shared_devices = devices.filter("users > 1").select("device", "anchor")
    edges = lookup_join(user_devices, shared_devices, "device").selectExpr(
        "user_id AS a", "anchor AS b"
    )
    components = connected_components(edges, max_edges_per_task).toDF(
        "user_id", "component"
    )

    # Attribute each key to its anchor user so it is counted only once per group.
    users = materialize(
        user_devices.selectExpr("user_id", "0 AS anchored")
        .union(devices.selectExpr("anchor", "1"))
        .groupBy("user_id")
        .agg(*named_columns(anchored="sum(anchored)"))
        .join(components, "user_id", "left")
    )
    groups = (
        users.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            *named_columns(
                least_user="min(user_id)", members="count(*)", devices="sum(anchored)"
            )
        )
    )
    return lookup_join(users, groups, "component").selectExpr(
        "user_id",
        "coalesce(least_user, user_id) AS group_id",
        "coalesce(members, 1) AS user_count",
        "coalesce(devices, anchored) AS key_count",
    )
