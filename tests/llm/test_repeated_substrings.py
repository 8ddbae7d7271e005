import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedwright.llm import queries
from feedwright.llm.repeated_substrings import (
    _find_candidate_suffixes,
    remove_repeated_substrings,
)
from feedwright.llm.suffix_sort import deep_shallow_sort
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, generate_prose
from tests.support import in_order, collect_sorted_rows


@given(
    st.sets(st.lists(st.sampled_from([b"\0", b"a", b"b", b"a" * 9])).map(b"".join)),
    st.sampled_from([8, 32]),
)
def test_deep_shallow_sort_matches_builtin_sort(strings, depth):
    assert deep_shallow_sort(list(strings), depth) == sorted(strings)


def test_removal_matches_brute_force(corpus, sample_rows, rng):
    passage = generate_prose(rng, 100)
    boundary_rows = [
        (2000, f"x{passage[:400]}y"),
        (2001, f"z{passage[:400]}"),
        (2002, passage[1:400]),
        (2003, "é" * 200),
    ]
    rows = [*sample_rows, *EDGE_CASE_ROWS, *boundary_rows, (2004, "b" * 401)]
    assert collect_sorted_rows(remove_repeated_substrings(corpus(rows))) == in_order(
        brute_force.without_repeats(rows, 400)
    )


@pytest.mark.parametrize("min_bytes, group_suffixes", [(8, 1024), (24, 3), (60, 2)])
def test_finds_all_repeats_when_fingerprint_groups_are_split(
    corpus, rng, min_bytes, group_suffixes
):
    """Surround a shared passage with low-entropy noise so that some substrings at its boundaries repeat exactly once."""

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 25)))

    passage = generate_prose(rng, 9)
    rows = [
        (doc_id, generate_noise() + passage + generate_noise()) for doc_id in range(120)
    ]
    rows += [rows[0]] * 2 + [(200, generate_prose(rng, 30))] * 9
    actual = remove_repeated_substrings(corpus(rows), min_bytes, group_suffixes)
    assert collect_sorted_rows(actual) == in_order(
        brute_force.without_repeats(rows, min_bytes)
    )
    actual = remove_repeated_substrings(
        corpus(rows), min_bytes + 7, group_suffixes, flag_bytes=min_bytes
    )
    assert collect_sorted_rows(actual) == in_order(
        expected_with_flagged_bytes(rows, min_bytes + 7, min_bytes)
    )


def expected_with_flagged_bytes(
    rows: list[tuple], min_bytes: int, flag_bytes: int
) -> list[tuple]:
    removal_results, flag_results = (
        brute_force.without_repeats(rows, length) for length in (min_bytes, flag_bytes)
    )
    return [
        (*row, n_bytes - len(unflagged_bytes))
        for row, (_, n_bytes, _, unflagged_bytes) in zip(removal_results, flag_results)
    ]


def test_repeated_passages_job_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            brute_force.sha256(retained_bytes),
            n_flagged,
        )
        for doc_id, n_bytes, spans, retained_bytes, n_flagged in expected_with_flagged_bytes(
            sample_rows, 400, 200
        )
    ]
    assert any(row[-1] and not row[2] for row in expected)
    assert collect_sorted_rows(
        queries.repeated_passages(spark, sample_dir)
    ) == in_order(expected)


def test_long_character_run_yields_single_candidate_position(spark, corpus):
    docs = spark.sql("SELECT binary('k') AS key, binary(repeat('a', 200000)) AS text")
    assert collect_sorted_rows(
        _find_candidate_suffixes(docs, [400], 1024).selectExpr("size(places)")
    ) == [(1,)]
    rows = [(1, f"<{'a' * 200_000}>"), (2, f"{'xyz' * 300} {'b' * 400} {'xyz' * 70}")]
    assert collect_sorted_rows(
        remove_repeated_substrings(corpus(rows), flag_bytes=200)
    ) == expected_with_flagged_bytes(rows, 400, 200)
