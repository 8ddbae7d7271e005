from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm import near_duplicates, queries
from feedwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    build_similarity_graph,
)
from feedwright.llm.prefix_tree import join_similar_sets
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, words
from tests.support import in_order, collect_sorted_rows


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 100),
)
def test_set_similarity_join_matches_brute_force(set_specs, min_percent):
    sets = [members for members, _ in set_specs]
    sizes = np.array([len(members) + n_unique for members, n_unique in set_specs])
    indices = np.arange(len(sets))
    actual = join_similar_sets(
        [np.array(sorted(members)) for members in sets],
        sizes,
        indices,
        indices[::2],
        min_percent,
    )
    assert {
        (a, b, overlap) for a, *matches in actual for b, overlap in zip(*matches)
    } == {
        (a, b, len(sets[a] & sets[b]))
        for a in indices
        for b in indices[::2]
        if 100 * len(sets[a] & sets[b])
        >= min_percent * (sizes[a] + sizes[b] - len(sets[a] & sets[b]))
    }


def test_groups_match_brute_force(corpus, sample_rows):
    rows = [
        *((doc_id + 100, text) for doc_id, text in sample_rows[:500]),
        *EDGE_CASE_ROWS,
    ]
    rows.append((99, rows[-4][1].replace("ka", "KA") + " more"))
    assert collect_sorted_rows(
        find_duplicate_groups(corpus(rows), SimilarityConfig(3, 90))
    ) == in_order(brute_force.jaccard_groups(rows, 3, 90))


@pytest.fixture
def edited_copies(rng):
    """Return edited copies of a document near the similarity threshold, including chains of successive edits."""
    base = words(rng, 120)
    texts = [base]
    for i in range(150):
        edited = list(texts[-1] if i % 3 == 0 else base)
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(len(edited))] = words(rng, 1)[0]
        texts.append(edited)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts[1:])]


def test_similarity_graph_has_expected_edges_and_degrees(corpus, edited_copies):
    rows = [*edited_copies, (150, edited_copies[0][1]), (151, None), (152, None)]
    expected = brute_force.jaccard_links(
        [brute_force.shingle_set(text, 5) for _, text in rows], 80
    )
    graph = build_similarity_graph(corpus(rows), SimilarityConfig(part_sets=40))
    members = collect_sorted_rows(graph.members)
    pairs = {(a, b): jaccard for a, b, jaccard in collect_sorted_rows(graph.pairs)}
    class_ids = {doc_id: class_id for doc_id, class_id, _ in members}
    expected_class_pairs = {
        tuple(sorted((class_ids[a], class_ids[b]))): jaccard
        for (a, b), jaccard in expected.items()
        if jaccard < 1
    }
    assert (
        pairs == expected_class_pairs
        and graph.pairs.count() == len(expected_class_pairs)
        and class_ids[0] == class_ids[150]
    )
    assert all(
        n_links == sum(doc_id in pair for pair in expected)
        for doc_id, _, n_links in members
    )


def test_splitting_blocks_preserves_duplicate_groups(corpus, edited_copies):
    rows = edited_copies
    expected = brute_force.jaccard_groups(rows, 5, 80)
    assert 5 < len({row[2] for row in expected}) < 140
    assert collect_sorted_rows(
        find_duplicate_groups(corpus(rows), SimilarityConfig(part_sets=6))
    ) == in_order(expected)


def test_templated_pages_are_compared_in_one_tile_per_pair(corpus, rng, monkeypatch):
    passages = [" ".join(words(rng, 15)) for _ in range(12)]
    slots = [words(rng, 5) for _ in range(12)]
    rows = [
        (
            doc_id,
            " ".join(
                f"{text} {rng.choice(choices)}"
                for text, choices in zip(passages, slots)
            ),
        )
        for doc_id in range(400)
    ]
    tile_plans = []
    plan_tiles = near_duplicates._outsider_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_outsider_tiles",
        lambda *args: tile_plans.append(plan_tiles(*args)) or tile_plans[-1],
    )
    expected = brute_force.jaccard_groups(rows, 3, 90)
    assert collect_sorted_rows(
        find_duplicate_groups(corpus(rows), SimilarityConfig(3, 90, part_sets=30))
    ) == in_order(expected)
    assert 200 < len({row[2] for row in expected}) < 400

    tiles = defaultdict(lambda: ([], []))
    for tile, stored, node in collect_sorted_rows(
        tile_plans[0], "tile", "stored", "node"
    ):
        tiles[tile][stored].append(node)
    comparison_counts = Counter(
        pair
        for sides in tiles.values()
        for pair in set(map(frozenset, product(*sides)))
    )
    assert set(comparison_counts.values()) == {1}


def test_near_duplicate_groups_job_matches_brute_force(spark, sample_dir, sample_rows):
    expected = brute_force.jaccard_groups(sample_rows, 3, 90)
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == in_order(expected)


def test_similarity_threshold_is_inclusive(corpus):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    assert collect_sorted_rows(
        find_duplicate_groups(corpus(enumerate(texts)), SimilarityConfig(1, 90)),
        "component_id",
    ) == [(0,), (0,), (2,), (3,)]


def test_drop_near_duplicates_keeps_one_row_per_group(corpus, rng):
    first_text, second_text = (" ".join(words(rng, 100)) for _ in range(2))
    docs = corpus(
        [
            (5, first_text),
            (3, f"{first_text} end"),
            (None, first_text),
            (7, second_text),
            (7, second_text),
            (8, None),
            (8, None),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == in_order(
        [(3, f"{first_text} end"), (7, second_text), (8, None), (8, None)]
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=0)
