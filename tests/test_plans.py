"""Tests for the physical plan properties that jobs need in order to scale."""

import datetime
import re

import pytest

from feedwright.cli import get_landing_jobs
from feedwright.plans.claims import feed, ledger, load
from feedwright.sources.tables import read_landing
from tests.support import get_physical_plan, collect_sorted_rows

# Expected shuffle count for each job that builds a single lazy plan.
EXPECTED_SHUFFLES = {
    "claims.parsed_lines": 0,
    "claims.derived_columns": 0,
    "claims.file_quality": 1,
    "claims.control_totals": 1,
    "claims.amount_quantiles": 1,
    "claims.failure_patterns": 2,
    "claims.resubmissions": 2,
    "claims.tier_by_specialty": 3,
    "events.typed_events": 0,
    "events.envelope_paths": 0,
    "events.tag_rows": 0,
    "events.frequent_tags": 3,
    "events.first_per_id": 2,
    "messages.decoded_messages": 0,
    "payments.expected_fields": 0,
    "payments.typed_payments": 0,
    "profiles.flat_profiles": 0,
    "staff.record_violations": 0,
}


@pytest.fixture
def plan(spark, datasets):
    return lambda job: get_physical_plan(
        get_landing_jobs()[job](spark, datasets["sample"])
    )


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_native_jobs_stay_in_the_jvm_and_parse_once(plan, job):
    plan_text = plan(job)
    assert not re.search("Python|Arrow|ExistingRDD|Cartesian|NestedLoop", plan_text)
    # Exclude parses that extract no fields: they only check a document's syntax after the typed parse fails.
    fallback_parses = len(
        re.findall(r" OR isnull\(from_json\(StructField\(_feedwright_fault", plan_text)
    )
    assert (
        plan_text.count("split(coalesce(") <= 1
        and plan_text.count("from_json(")
        + plan_text.count("parseJson(")
        - fallback_parses
        <= 1
    )
    assert len(re.findall(r"\bExchange ", plan_text)) == EXPECTED_SHUFFLES[job]


def test_reports_prune_unused_columns(plan):
    assert "ReadSchema: struct<line:string>" in plan("claims.amount_quantiles")
    assert "ReadSchema: struct<doc:string>" in plan("events.frequent_tags")


@pytest.mark.parametrize("job", ["claims.top_providers", "events.tags_by_tier"])
def test_rankings_apply_group_limit_before_shuffle(plan, job):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan(job))


def test_date_range_query_prunes_partitions(spark, datasets, workspace):
    table = workspace.table("claims")
    load.append_claims(
        feed.parse_valid_claims(
            read_landing(spark, datasets["awkward"], "claim_lines")
        ),
        table,
    )
    weekly_totals_df = load.compute_tier_totals(
        spark, table, datetime.date(2024, 1, 15), datetime.date(2024, 1, 21)
    )
    assert "InMemoryFileIndex(3 paths)" in get_physical_plan(weekly_totals_df)


def test_bucketed_patient_join_shuffles_only_the_skewed_key(spark, workspace):
    patients_df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 7, id) AS patient_id", "1D AS amount", "'x' AS claim_id"
    )
    date_literal = "DATE '2024-01-01'"
    claims_df = patients_df.selectExpr(
        "*",
        "'n' AS provider_npi",
        "'c' AS procedure_code",
        f"{date_literal} AS {feed.SERVICE_DAY_COLUMN}",
        f"{date_literal} AS arrived_at",
    )
    tables = workspace.table("feed"), workspace.table("ledger")
    ledger.write_bucketed_by_patient(
        claims_df,
        patients_df.selectExpr("*", f"{date_literal} AS service_date"),
        *tables,
    )
    history_df = ledger.summarize_patient_history(spark, *tables)

    plan_text = get_physical_plan(history_df)
    bucketed_plan = plan_text[: plan_text.rindex("SortMergeJoin")]
    skewed_plan = plan_text[plan_text.rindex("SortMergeJoin") :]
    assert "Exchange" not in bucketed_plan and skewed_plan.count("Exchange") == 2
    assert collect_sorted_rows(
        spark.table(tables[0]).filter("busy").select("patient_id").distinct()
    ) == [(7,)]
    assert history_df.count() == 400 and history_df.filter("patient_id = 7").first()[
        1:3
    ] == (201, 201)


def test_review_sample_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("claims.review_sample"))
