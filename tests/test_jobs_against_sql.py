"""Compare every job that has an exact result with its DuckDB reference query on all three datasets."""

import importlib

import pytest

from feedwright.cli import get_landing_jobs
from tests.support import assert_same_rows, run_sql, run_concurrently, selected_cases

# Error message wording and parser choice are implementation-specific and are covered by other tests.
OPEN_COLUMNS = {
    "events.audited_events": ("_error",),
    "staff.quoted_payroll": ("_parse_error",),
    "staff.handed_over_payroll": ("parser",),
}
# Jobs that rely on sampling, approximation, models or Python's case mapping are checked against invariants instead.
JOBS_WITHOUT_SQL = {
    "claims.amount_quantiles",
    "claims.distinct_estimates",
    "claims.expected_amounts",
    "claims.model_scores",
    "claims.predicted_specialties",
    "claims.review_sample",
    "events.frequent_tags",
    "events.sampled_fields",
    "staff.upper_names",
}


def get_reference_sql(job: str) -> str:
    feed, name = job.split(".")
    return getattr(
        importlib.import_module(f"feedwright.plans.{feed}.duckdb_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    def compare(job: str, dataset: str) -> None:
        actual_df = get_landing_jobs()[job](spark, datasets[dataset])
        assert_same_rows(
            actual_df,
            run_sql(get_reference_sql(job), datasets[dataset]),
            OPEN_COLUMNS.get(job, ()),
        )

    return run_concurrently(selected_cases(request, "job", "dataset"), compare)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", sorted(set(get_landing_jobs()) - JOBS_WITHOUT_SQL))
def test_job_matches_reference_sql(comparisons, job, dataset):
    comparisons[job, dataset].result()
