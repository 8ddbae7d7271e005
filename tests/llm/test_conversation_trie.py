"""Tests for the conversation prefix trie. All conversations built here are synthetic."""

import pytest

from feedwright.llm import queries
from feedwright.llm.conversation_trie import build_trie, with_turns
from feedwright.llm.corpus import read_table
from tests.llm import brute_force
from tests.support import in_order, collect_sorted_rows


@pytest.fixture
def check(frame):
    def assert_matches_brute_force(
        rows: list[tuple], extra_conv_ids: tuple = (), **trie_options: int
    ) -> None:
        turns = frame(
            "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
        ).repartition(3)
        turns = turns.selectExpr(
            "*",
            *(f"'extra' AS {name}" for name in ("node", "depth", "running", "total")),
        )
        trie = build_trie(
            turns, frame("conv_id BIGINT", extra_conv_ids), **trie_options
        )
        conversations = {
            conv_id: [] for conv_id in extra_conv_ids if conv_id is not None
        } | brute_force.ordered_turns(rows)
        assert collect_sorted_rows(queries.describe_trie(trie)) == in_order(
            brute_force.prefix_trie(conversations)
        )

    return assert_matches_brute_force


def test_shared_prefixes_job_matches_brute_force(spark, sample_dir):
    conversations = brute_force.ordered_turns(
        collect_sorted_rows(read_table(spark, sample_dir, "conversations"))
    )
    assert collect_sorted_rows(queries.shared_prefixes(spark, sample_dir)) == in_order(
        brute_force.prefix_trie(conversations)
    )


def test_small_trie_has_expected_nodes_and_ends(frame):
    conversations = {
        1: ["hello", "yes"],
        2: ["hello", "no"],
        3: ["hello"],
        4: ["hello", "yes"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_trie(frame("conv_id INT, turn INT, role STRING, text STRING", rows))
    assert collect_sorted_rows(trie.nodes.drop("node")) == [
        (1, 0, None, 4, 1, 2, 18),
        (1, 1, 1, 4, 2, 2, 18),
        (1, 2, 1, 2, 0, 1, 3),
        (2, 2, 1, 1, 0, 1, 0),
    ]
    end_nodes = trie.ends.withColumnRenamed("conv_id", "member").join(
        trie.nodes, "node"
    )
    assert collect_sorted_rows(end_nodes, "member", "conv_id", "depth") == [
        (1, 1, 2),
        (2, 2, 2),
        (3, 1, 1),
        (4, 1, 2),
    ]


def test_conversations_can_be_reconstructed_from_trie_nodes(frame, rng):
    messages = [("user", "hi"), ("bot", "hi"), (None, None), ("user", "é" * 1000)]
    rows = [
        (conv_id, i // 2, *rng.choice(messages))
        for conv_id in range(80)
        for i in range(rng.randint(1, 9))
    ]
    turns = frame(
        "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
    ).selectExpr("*", "0 AS symbol")
    trie = build_trie(turns, segment_turns=4)
    nodes = with_turns(trie, turns).collect()
    nodes_by_id = {bytes(n.node): n for n in nodes}
    nodes_by_position = {(n.conv_id, n.depth): n for n in nodes}

    def get_path(node) -> list[tuple]:
        return (
            [
                *get_path(nodes_by_position[node.parent_conv_id, node.depth - 1]),
                (node.role, node.text),
            ]
            if node.depth
            else []
        )

    restored = {
        end.conv_id: get_path(nodes_by_id[bytes(end.node)])
        for end in trie.ends.collect()
    }
    assert restored == brute_force.ordered_turns(rows) and len(nodes_by_id) == len(
        nodes
    ) < len(rows)
    assert (nodes_by_position[0, 0].role, nodes_by_position[0, 0].text) == (None, None)


def test_handles_nulls_ties_duplicates_and_empty_conversations(check):
    long_text = "\U0001f600" * 300_000
    rows = [
        (1, None, None, None),
        (1, -4, "user", "b"),
        (2, 0, "", ""),
        (2, 1, "user", "b"),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "user", "z"),
        (3, 0, "user", "é"),
        (3, 0, "bot", "é"),
        (10, 1, "bot", "é"),
        (10, 2, "user", "z"),
    ]
    rows += [
        (-7, 0, "ab", "c"),
        (9, 0, "a", "bc"),
        (11, 5, "user", long_text),
        (11, 5, "user", long_text),
        (8, 0, "user", long_text),
    ]
    check(rows, extra_conv_ids=(100, 20, 20, -8, None, 3))


def test_short_conversations_without_ties_skip_global_sort(check, monkeypatch):
    monkeypatch.delattr("feedwright.llm.conversation_trie.running_total")
    rows = [
        (1, 9, "user", "c"),
        (1, None, "user", "a"),
        (1, 9, "bot", "b"),
        (2, -1, "user", "a"),
        (2, 0, "bot", "b"),
    ]
    check(
        rows + [(3, -turn, "user", str(turn)) for turn in range(63)],
        extra_conv_ids=(2, 4),
    )


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(check):
    check([])
    check([], extra_conv_ids=(2, 1))


@pytest.mark.parametrize("segment_turns, block_sequences", [(2, 24), (64, 520)])
def test_trie_is_independent_of_block_and_segment_size(
    check, rng, segment_turns, block_sequences, without_broadcasts
):
    """Use skewed input: a third of the conversations are identical, the rest branch at every depth, and a few are long."""
    sequences = ["abab"] * 300 + [
        "".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(600)
    ]
    sequences += [
        "ab" * 32,
        "ab" * 32 + "c",
        "ab" * 70,
        "ab" * 70,
        "ab" * 66 + "cc",
        "cb" + "ab" * 69,
    ]
    conv_ids = rng.sample(range(-500, 5000), len(sequences))
    rows = [
        (conv_id, turn, "user", letter * (ord(letter) % 7))
        for conv_id, sequence in zip(conv_ids, sequences)
        for turn, letter in enumerate(sequence)
    ]
    check(rows, segment_turns=segment_turns, block_sequences=block_sequences)
