from collections import Counter

import pytest

from feedwright.llm import queries
from feedwright.llm.corpus import read_table
from feedwright.llm.source_divergence import (
    TilingConfig,
    _smoothed_share_expr,
    audit_sources,
    explain_pairs,
)
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, generate_prose
from tests.support import in_order, collect_sorted_rows


@pytest.fixture
def check(frame):
    def assert_matches_brute_force(
        rows: list[tuple], min_documents: int, tiling: TilingConfig = TilingConfig()
    ) -> tuple[list, list]:
        docs_df = frame("lang STRING, source STRING, text STRING", rows).repartition(3)
        docs_df = docs_df.selectExpr(
            "*",
            *(
                f"'extra' AS {name}"
                for name in ("term", "count", "group", "p", "value")
            ),
        )
        audit = audit_sources(docs_df, min_documents, tiling=tiling)
        pairs, terms = map(
            in_order, brute_force.source_divergences(rows, min_documents)
        )
        assert (
            collect_sorted_rows(audit.pairs) == pairs
            and collect_sorted_rows(audit.terms) == terms
        )
        return pairs, terms

    return assert_matches_brute_force


def test_source_divergences_job_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "lang", "source", "text"
    )
    rows_by_kind = dict(zip(("pair", "term"), brute_force.source_divergences(rows)))
    expected = [
        (*row[:2], kind, *row[2:])
        for kind, kind_rows in rows_by_kind.items()
        for row in kind_rows
    ]
    assert collect_sorted_rows(
        queries.source_divergences(spark, sample_dir)
    ) == in_order(expected)


def test_handles_nulls_empty_groups_ties_and_languages_without_terms(check):
    rows = [
        ("en", [None, "", "a", "é"][i % 4], text)
        for i, (_, text) in enumerate(EDGE_CASE_ROWS)
    ]
    rows += [
        ("en", "mute", "123"),
        (None, "a", "once"),
        ("", "b", None),
        ("alone", "a", "x x"),
        ("alone", "a", "x"),
    ]
    rows += [
        ("tied", source, "Z z_É[é`～{\U0001f600@z")
        for source in ("～", "\U0001f600", "Z")
    ]
    rows += [("tied", "other", "rest " * 50)] * 2
    pairs, terms = check(rows, 2)
    assert [row for row in pairs if row[0] == ""] == [
        ("", "a", "b", 0, 1),
        ("", "b", "a", 0, 1),
    ]
    assert not [row for row in pairs + terms if row[0] == "alone"]
    ranking = sorted((row[4], row[2]) for row in pairs if row[:2] == ("tied", "other"))
    assert [peer for _, peer in ranking] == ["Z", "～", "\U0001f600"]


@pytest.mark.parametrize("tiling", [TilingConfig(4, 60, 2), TilingConfig(1, 10**6, 0)])
def test_results_are_independent_of_tiling_banding_and_salting(
    check, rng, tiling, without_broadcasts
):
    sources = ["hot"] * 6 + [f"s{i}" for i in range(12)]
    check(
        [
            (
                rng.choice("xy"),
                rng.choice(sources),
                generate_prose(rng, rng.randint(0, 80)),
            )
            for _ in range(200)
        ],
        3,
        tiling,
    )


def test_term_contributions_sum_to_pair_divergence(frame):
    texts = {"a": "x x x y w v", "b": "y y z", "mute": ""}
    audit = audit_sources(
        frame(
            "lang STRING, source STRING, text STRING",
            [("en", *row) for row in texts.items()],
        ),
        1,
    )

    def smoothed_share(source: str, term: str) -> int:
        counts = Counter(texts[source].split())
        return 1 + 10**9 * (counts[term] + 2) // (counts.total() + 2 * 5)

    expected = []
    for source, peer in (("a", "b"), ("mute", "b")):
        shares = [
            (t, smoothed_share(source, t), smoothed_share(peer, t))
            for t in sorted({*texts[source].split(), *texts[peer].split()})
        ]
        contributions = sorted(
            ((t, p, q, (p - q) ** 2 // (p + q)) for t, p, q in shares),
            key=lambda row: -row[3],
        )
        expected += [
            ("en", source, peer, *row, rank)
            for rank, row in enumerate(contributions, 1)
        ]
    requested_pairs = [
        ("en", "a", "b"),
        ("en", "a", "b"),
        ("en", "mute", "b"),
        ("en", "a", None),
        ("fr", "a", "b"),
    ]
    assert collect_sorted_rows(
        explain_pairs(
            audit, frame("lang STRING, source STRING, peer STRING", requested_pairs)
        )
    ) == in_order(expected)
    pair_df = audit.pairs.filter("source = 'a' AND peer = 'b'")
    assert (
        sum(row.value for row in explain_pairs(audit, pair_df).collect())
        == pair_df.first().value
    )


def test_smoothed_share_is_exact_beyond_64_bits(spark):
    count = 10**14 + 1
    total = 3 * 10**14 + 7
    vocab_size = 10**7
    df = spark.sql(
        f"SELECT {count}L AS count, {total}L AS total, {vocab_size}L AS vocabulary"
    )
    assert df.selectExpr(_smoothed_share_expr("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 2) // (total + 2 * vocab_size)
