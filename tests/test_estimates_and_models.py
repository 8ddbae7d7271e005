"""Tests that validate samples, sketches and models against exact results and held-out rows."""

import bisect
import math
import statistics
from collections import Counter

import pytest

from feedwright.functions.sql import case_when
from feedwright.operators.ordering import sample_per_group
from feedwright.plans.claims import feed, models, queries, reports
from feedwright.plans.claims.duckdb_sql import WITH_CLAIMS
from feedwright.plans.events import queries as event_queries
from feedwright.plans.events import reports as event_reports
from feedwright.plans.events.duckdb_sql import TAG_ROWS, WITH_EVENTS
from feedwright.sources.tables import read_landing
from feedwright.workspace import materialize
from tests.support import data_dir, collect_sorted_rows, run_sql

PROVIDERS_SCHEMA = "npi STRING, name STRING, specialty STRING, updated_at TIMESTAMP_NTZ"


def query_exact_rows(sql: str, dataset_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, dataset_dir).to_pylist()]


@pytest.fixture(params=["larger", "awkward", "empty"])
def folder(request, datasets):
    return data_dir("sf0.01") if request.param == "larger" else datasets[request.param]


@pytest.fixture(scope="module")
def claims(spark):
    return materialize(
        feed.parse_valid_claims(read_landing(spark, data_dir("sf0.01"), "claim_lines"))
    )


def test_review_sample_is_stratified_by_error_class(spark, folder):
    error_class_expr = "IF(parse_failure IS NULL, _parse_errors, 'PARSE_FAIL')"
    sql = f"{WITH_CLAIMS} SELECT {error_class_expr}, line_id, line FROM judged WHERE _parse_errors IS NOT NULL"
    rejected = set(query_exact_rows(sql, folder))
    class_counts = Counter(row[0] for row in rejected)
    sample = collect_sorted_rows(queries.review_sample(spark, folder))
    sampled_lines = {
        (error_class, line_id, line) for error_class, _, _, line_id, line in sample
    }
    assert sampled_lines <= rejected and len(sampled_lines) == len(sample)
    assert {row[:3] for row in sample} == {
        (error_class, rank, n)
        for error_class, n in class_counts.items()
        for rank in range(1, min(n, 25) + 1)
    }


def test_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(40_000).selectExpr("id", "id % 100 AS g")
    sample = collect_sorted_rows(sample_per_group(df, "g", "id", 20, seed=1))
    assert sample == collect_sorted_rows(
        sample_per_group(df.repartition(3), "g", "id", 20, seed=1)
    )
    assert sample != collect_sorted_rows(sample_per_group(df, "g", "id", 20, seed=2))
    assert all(
        420 < n < 580 for n in Counter(row[0] // 10_000 for row in sample).values()
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = f"{WITH_CLAIMS} SELECT procedure_code, list_sort(list(amount)) FROM valid WHERE isfinite(amount) GROUP BY 1"
    amounts = dict(query_exact_rows(sql, folder))
    result = collect_sorted_rows(queries.amount_quantiles(spark, folder))
    assert {row[0] for row in result} == set(amounts)
    for code, n, min_amount, *estimates, max_amount in result:
        values = amounts[code]
        assert (n, min_amount, max_amount) == (len(values), values[0], values[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 1 - 0.005 * n <= q * n <= max_rank + 1 + 0.005 * n
            )


def test_quantile_sketches_merge_across_partitions_within_tolerance(spark):
    amounts_df = spark.range(300_000, numPartitions=16).selectExpr(
        "'X' AS procedure_code", "id + 1D AS amount"
    )
    row = reports.amount_quantiles(amounts_df).first()
    assert [row.p50, row.p90, row.p99] == pytest.approx(
        [150_000, 270_000, 297_000], abs=300
    )


def test_approximate_distinct_counts_are_within_tolerance(spark, folder):
    counts_sql = (
        "count(*), count(DISTINCT patient_id), count(DISTINCT provider_npi) FROM valid"
    )
    month_expr = "coalesce(strftime(service_date_parsed, '%Y-%m'), 'none')"
    sql = f"{WITH_CLAIMS} SELECT {month_expr}, {counts_sql} GROUP BY 1 UNION ALL SELECT 'all', {counts_sql}"
    expected = {row[0]: row[1:] for row in query_exact_rows(sql, folder)}
    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.distinct_estimates(spark, folder))
    }
    assert result.keys() == expected.keys()
    for period, (n, *estimates) in result.items():
        assert n == expected[period][0]
        assert estimates == pytest.approx(expected[period][1:], rel=0.03)


def test_frequent_tags_are_found(spark, folder):
    counts = Counter(
        tag for _, _, tag in query_exact_rows(TAG_ROWS, folder) if tag is not None
    )
    assert_heavy_hitters(
        collect_sorted_rows(event_queries.frequent_tags(spark, folder)), counts
    )


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    branches = [
        ("id % 100 = 0", "'one percent'"),
        ("id % 250 = 1", "'rare'"),
        ("id < 30000", "'early'"),
    ]
    tag_expr = case_when(branches, otherwise="string(id)")
    tags_df = spark.range(100_000, numPartitions=8).selectExpr(f"{tag_expr} AS tag")
    result_df = event_reports.frequent_tags(
        tags_df.selectExpr("to_json(named_struct('tags', array(tag))) AS doc")
    )
    assert_heavy_hitters(
        collect_sorted_rows(result_df),
        Counter(row[0] for row in collect_sorted_rows(tags_df)),
    )


def assert_heavy_hitters(result: list[tuple], counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {tag for tag, n in counts.items() if n >= 0.01 * total} <= {
        row[0] for row in result
    }
    for tag, estimate, reported_total in result:
        assert (
            reported_total == total
            and counts[tag] >= 0.005 * total
            and abs(estimate - counts[tag]) <= 0.005 * total
        )


def test_sampled_field_profile_approximates_full_dataset(spark, folder):
    sql = f"{WITH_EVENTS} SELECT field, count(*), list_distinct(list(kind)) FROM members GROUP BY 1"
    expected = {row[0]: row[1:] for row in query_exact_rows(sql, folder)}
    result = collect_sorted_rows(event_queries.sampled_fields(spark, folder))
    assert {field for field, (n, _) in expected.items() if n >= 200} <= {
        row[0] for row in result
    }
    for field, data_type, estimate in result:
        n, observed_types = expected[field]
        assert abs(estimate - n) <= 15 * math.sqrt(n) + 20
        assert data_type in (
            {*observed_types, "string"}
            if len(observed_types) != 1 or n < 200
            else observed_types
        )


def test_specialty_model_generalizes_to_held_out_providers(spark, claims):
    fit = models.predict_specialties(
        claims, read_landing(spark, data_dir("sf0.01"), "providers")
    )
    rows = collect_sorted_rows(fit.predictions)
    active_providers_sql = f"""{WITH_CLAIMS}
        SELECT provider_npi, count(procedure_code) AS n FROM valid
        WHERE provider_npi IS NOT NULL GROUP BY 1 HAVING n >= 5"""
    assert {row[:2] for row in rows} == set(
        query_exact_rows(active_providers_sql, data_dir("sf0.01"))
    )
    is_correct = [
        predicted == label for _, _, label, split, predicted in rows if split == "test"
    ]
    assert fit.test_rows == len(is_correct) >= 50 and fit.test_score == pytest.approx(
        statistics.mean(is_correct)
    )
    assert fit.test_score > 0.9
    assert {row[4] for row in rows} <= {row[2] for row in rows if row[3] == "train"}


def test_specialty_prediction_has_no_label_leakage(frame):
    code_by_npi = {
        "1": "A",
        "2": "A",
        "3": "B",
        "4": "B",
        "6": "A",
        "7": "Z",
        "10": "A",
        "11": "B",
    }
    labels = dict(
        zip(
            code_by_npi,
            [" Eyes", "EYES", "feet", "feet", "lonely", "feet", "held out", " "],
        )
    )
    claims_df = frame(
        "provider_npi STRING, procedure_code STRING",
        [*code_by_npi.items()] * 5 + [("12", "A")] * 4,
    )
    providers_df = frame(
        PROVIDERS_SCHEMA, [(npi, None, label, None) for npi, label in labels.items()]
    )
    result = {
        row[0]: row[2:]
        for row in collect_sorted_rows(
            models.predict_specialties(claims_df, providers_df).predictions
        )
    }
    assert result["6"] == ("lonely", "train", "eyes")
    assert result["10"] == ("held out", "test", "eyes")
    assert result["11"] == (None, "unlabelled", "feet")
    assert result.keys() == code_by_npi.keys() and result["7"][2] in (
        "eyes",
        "feet",
        "lonely",
    )


def test_predictions_are_null_without_labels(frame):
    claims_df = frame("provider_npi STRING, procedure_code STRING", [("1", "A")] * 5)
    fit = models.predict_specialties(claims_df, frame(PROVIDERS_SCHEMA, []))
    assert (
        collect_sorted_rows(fit.predictions) == [("1", 5, None, "unlabelled", None)]
        and fit.test_score is None
    )


def test_amount_model_outperforms_median_baseline(claims):
    fit = models.predict_amounts(claims)
    rows = collect_sorted_rows(fit.predictions)
    median = statistics.median(row[2] for row in rows if row[1] == "train")
    test_rows = [row for row in rows if row[1] == "test"]
    assert fit.test_score == pytest.approx(
        statistics.mean(abs(math.log(row[2] / row[3])) for row in test_rows)
    )
    assert fit.test_score < 0.25 * statistics.mean(
        abs(math.log(row[2] / median)) for row in test_rows
    )
    assert all(
        is_suspect == (amount > 10 * predicted)
        for _, _, amount, predicted, is_suspect in rows
    )
    assert rows == collect_sorted_rows(
        models.predict_amounts(claims.repartition(5)).predictions
    )


def test_scorecard_compares_each_model_to_constant_baseline(frame):
    code_by_npi = {
        "1": "A",
        "2": "A",
        "3": "A",
        "4": "B",
        "6": "B",
        "10": "A",
        "15": "B",
    }
    procedures_df = frame(
        "provider_npi STRING, procedure_code STRING", [*code_by_npi.items()] * 5
    )
    providers_df = frame(
        PROVIDERS_SCHEMA,
        [
            (npi, None, {"A": "eyes", "B": "feet"}[code], None)
            for npi, code in code_by_npi.items()
        ],
    )
    amount_rows = [
        *((line_id, "p", "A", 1.0) for line_id in (1, 2, 10)),
        *((line_id, "p", "B", math.e) for line_id in (3, 5)),
    ]
    amounts_df = frame(
        "line_id BIGINT, provider_npi STRING, procedure_code STRING, amount DOUBLE",
        amount_rows,
    )
    fits = {
        "specialty": models.predict_specialties(procedures_df, providers_df),
        "amount": models.predict_amounts(amounts_df),
    }
    assert collect_sorted_rows(models.build_scorecard(fits)) == [
        ("amount", "mean_log_error", 2, pytest.approx(0), pytest.approx(0.5)),
        ("specialty", "accuracy", 2, 1.0, 0.5),
    ]


def test_model_scores_are_null_for_empty_input(spark, datasets):
    scores_df = queries.model_scores(spark, datasets["empty"])
    assert (
        collect_sorted_rows(scores_df, "test_rows", "test_score", "baseline_score")
        == [(0, None, None)] * 2
    )


def test_amount_model_handles_unseen_codes_without_test_set_leakage(frame):
    rows = [(i, "p", "A", 100.0) for i in (1, 2, 3)]
    rows += [(4, None, None, 1e308), (6, "p", "A", 0.0), (7, "p", "A", math.inf)]
    rows += [(i, "p", "A", 10_000.0) for i in (5, 10, 15, 20)] + [
        (25, "new", "unseen", 1.0)
    ]
    claims_df = frame(
        "line_id BIGINT, provider_npi STRING, procedure_code STRING, amount DOUBLE",
        rows,
    )
    result = collect_sorted_rows(models.predict_amounts(claims_df).predictions)
    assert {row[0] for row in result if row[4]} == {4, 5, 10, 15, 20} and len(
        result
    ) == 9
    assert [row[3] for row in result] == pytest.approx([100] * 9, rel=0.005)
