import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwright.llm.corpus import select_texts
from feedwright.llm.packing import PackingConfig, choose_cuts, pack_documents
from feedwright.llm.queries import get_default_tokenizer, packed_sequences
from feedwright.llm.shards import ROW_BYTES, assign_ordered_shards
from feedwright.llm.tokens import WordCachingTokenizer, read_tokenizer
from tests.llm.made_up import EDGE_CASE_ROWS
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    " ",
    "\x85",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "中",
    "7",
]


@cache
def tokenizers() -> tuple[Tokenizer, WordCachingTokenizer]:
    base_tokenizer = Tokenizer.from_file(get_default_tokenizer())
    return base_tokenizer, WordCachingTokenizer(base_tokenizer.to_str(), 1)


def expected_ids(text: str | None) -> list[int]:
    return [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2)
        ).map("".join),
        min_size=1,
    )
)
def test_caching_tokenizer_matches_base_tokenizer(texts):
    stream = tokenizers()[1].encode(pa.array(texts, pa.string()))
    assert stream.ids.tolist() == [
        token for text in texts for token in expected_ids(text)
    ]
    assert stream.lengths.tolist() == [len(expected_ids(text)) for text in texts]


def test_sentences_end_after_periods_and_before_newlines():
    assert tokenizers()[1].encode(
        pa.array(["a b", "", "c. d e\nf"])
    ).sentence_ends.tolist() == [6, 8]


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 6)), min_size=1, max_size=30)
)
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    min_costs = [0]
    for j, end in enumerate(positions[1:], 1):
        min_costs.append(
            min(
                min_costs[i] + 10 - (end - start) + penalties[j]
                for i, start in enumerate(positions[:j])
                if end - start <= 10
            )
        )
    cuts = choose_cuts(positions, penalties, 10)
    assert max(b - a for a, b in pairwise(cuts)) <= 10
    assert (
        sum(10 - (b - a) + penalties[positions.index(b)] for a, b in pairwise(cuts))
        == min_costs[-1]
    )


@pytest.mark.parametrize("max_tokens, shard_bytes", [(2048, 2**30), (64, 2**19)])
def test_packed_chunks_reconstruct_documents_in_order(
    corpus, sample_rows, max_tokens, shard_bytes
):
    rows = [*((doc_id + 100, text) for doc_id, text in sample_rows), *EDGE_CASE_ROWS]
    chunks = (
        pack_documents(
            corpus(rows),
            get_default_tokenizer(),
            PackingConfig(max_tokens),
            shard_bytes,
        )
        .coalesce(1)
        .collect()
    )
    documents, sequence_lengths = [], defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.offset, chunk.start) == (
            sequence_lengths[chunk.sequence_id],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
        sequence_lengths[chunk.sequence_id] += chunk.length
    expected = [
        (doc_id, len(token_ids := expected_ids(text)), token_ids)
        for doc_id, text in rows
    ]
    assert sorted(documents, key=repr) == sorted(expected, key=repr)
    assert [doc[0] for doc in documents] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert max(sequence_lengths.values()) <= max_tokens
    assert max_tokens < 2048 or sum(
        sequence_lengths.values()
    ) > 0.98 * max_tokens * len(sequence_lengths)


def test_packing_is_deterministic_across_actions_and_partition_counts(corpus):
    rows = [(doc_id, "a b. " * (doc_id % 7)) for doc_id in range(-2000, 2000)]
    packed_a, packed_b = (
        pack_documents(
            corpus(rows, n), get_default_tokenizer(), PackingConfig(64), 2**17
        )
        for n in (3, 5)
    )
    assert (
        collect_sorted_rows(packed_a)
        == collect_sorted_rows(packed_a)
        == collect_sorted_rows(packed_b)
    )


def test_shards_are_balanced_by_bytes_and_ordered_by_doc_id(corpus):
    doc_ids = [-(2**63), *range(-300, 300), 2**63 - 1]
    rows = [
        *((None, str(i)) for i in range(400)),
        *((doc_id, "x" * (1000 if doc_id > 250 else 0)) for doc_id in doc_ids),
    ]
    sharded_rows = assign_ordered_shards(select_texts(corpus(rows)), 10_000).collect()
    shard_sizes = defaultdict(int)
    for row in sharded_rows:
        shard_sizes[row.shard] += len(row.text) + ROW_BYTES
    assert [row.doc_id for row in sharded_rows] == [doc_id for doc_id, _ in rows]
    assert list(shard_sizes) == list(range(12)) and all(
        8_500 < size < 11_000 for size in shard_sizes.values()
    )


def test_choose_cuts_prefers_later_cut_on_tie():
    assert choose_cuts([0, 4, 6, 10], [0, 0, 0, 0], 6) == [0, 6, 10]


def test_packed_sequences_job_checksums_each_token_once(spark, sample_dir, sample_rows):
    token_ids_by_doc = {
        doc_id: np.array(expected_ids(text), "<u4") for doc_id, text in sample_rows
    }
    tokens_seen = defaultdict(int)
    for chunk in sorted(packed_sequences(spark, sample_dir).collect()):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_seen[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        tokens_seen[chunk.doc_id] += chunk.length
    assert tokens_seen == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_documents_that_fit_are_not_split(corpus):
    chunks = pack_documents(
        corpus((doc_id, "a b c. d e f") for doc_id in range(6)),
        get_default_tokenizer(),
        PackingConfig(17),
    ).collect()
    assert (
        sorted((chunk.length, chunk.offset) for chunk in chunks)
        == [(8, 0)] * 3 + [(8, 8)] * 3
    )


def test_rejects_non_byte_level_tokenizer(spark):
    assert read_tokenizer(spark, f"file://{get_default_tokenizer()}") == read_tokenizer(
        spark, get_default_tokenizer()
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(
            spark, get_default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k")
        )
