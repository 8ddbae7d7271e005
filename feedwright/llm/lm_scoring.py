"""Data selection by cross-entropy difference (Moore and Lewis, ACL 2010).

Two bigram models are trained: a target model on the target documents and a background model on the whole
corpus. To be comparable, they share the target vocabulary and the same smoothing, and background counts are
scaled to the target's size. A document's score is the mean per-token difference between their losses.

The bigram table grows with the corpus and is never collected. The corpus is stored as blocks of token
ids. Each block sends its pre-aggregated bigram counts to hash buckets, which return the global totals.
Each bigram is therefore shuffled once per block, regardless of its frequency. When the bucket count exceeds
the fan-out limit, intermediate levels of relays aggregate the counts and propagate the totals back.

The vocabulary also grows, so only its head (the most frequent words) is broadcast. Each block assigns local
ids to its other words and resolves them with a join, once per block. Across blocks they are identified by hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, monotonically_increasing_id

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import (
    Words,
    flatten_list_array,
    hash_strings,
    to_list_array,
    mix_hashes,
    count_occurrences,
    lengths_to_offsets,
    runs,
    unique_with_inverse,
    slice_text_batches,
)
from feedwright.llm.corpus import select_texts
from feedwright.workspace import materialize

HEAD_WORDS = 500_000
BUCKET_TOKENS = 1_500_000
FAN_OUT = 256
SCORES = "doc_id BIGINT, in_target BOOLEAN, n_tokens BIGINT, target_loss DOUBLE, background_loss DOUBLE"

_REQUESTS = (
    "bucket BIGINT, block BIGINT, bigrams BINARY, target ARRAY<{0}>, corpus ARRAY<{0}>"
)
_TOTALS = "bucket BIGINT, block BIGINT, target ARRAY<FLOAT>, corpus ARRAY<FLOAT>"
_MODELS = ("target", "corpus")
_BLOCK_BYTES = 2**22
_BORDER, _UNKNOWN, _FIRST_WORD = range(3)


@dataclass(frozen=True)
class _Unigrams:
    """The vocabulary head: sorted word ``hashes``, their ``ids``, and target and corpus counts indexed by id.

    Frequent words get small ids so that id arrays compress well. ``n_types`` (distinct tokens) and
    ``n_tokens`` (total tokens per model) cover the full vocabulary, not just the head.
    """

    hashes: np.ndarray
    ids: np.ndarray
    target: np.ndarray
    corpus: np.ndarray
    n_types: int
    n_tokens: dict[str, int]


@dataclass(frozen=True)
class _Route:
    """Butterfly network routing: each level replaces one digit of a bigram's address with that digit of its hash.

    This limits the fan-out of every block and relay to ``fan``, with similar fan-in, regardless of corpus size.
    """

    fan: int
    levels: int

    @classmethod
    def reaching(cls, num_buckets: int, fan_out: int) -> "_Route":
        levels = max(1, math.ceil(math.log(num_buckets, fan_out)))
        return cls(min(fan_out, math.ceil(num_buckets ** (1 / levels))), levels)

    def next_stops(self, sender: int, bigrams: np.ndarray, level: int) -> np.ndarray:
        first, second = bigrams.view(np.uint64)
        address = sender % self.fan**self.levels
        stride = self.fan**level
        digits = (
            mix_hashes(mix_hashes(first) + second)
            // np.uint64(stride)
            % np.uint64(self.fan)
        ).view(np.int64)
        return address + (digits - address // stride % self.fan) * stride


def cross_entropy_difference(
    docs: DataFrame,
    in_target: str,
    head_words: int = HEAD_WORDS,
    prior_weight: float = 500.0,
    bucket_tokens: int = BUCKET_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss`` and ``background_loss``
    (in bits per token), and their difference, ``score``. Lower scores mean greater similarity to the target.

    ``in_target`` is a SQL predicate on ``docs``; null is treated as false. Text is tokenized on ASCII
    whitespace and an end-of-document token is appended, so empty text has one token. The vocabulary contains
    every word that occurs at least twice in the target; all others map to a single unknown token. The
    ``head_words`` most frequent words are broadcast, which affects performance but not scores. Each context is
    smoothed towards the unigram distribution with ``prior_weight`` pseudo-counts. Scoring excludes a document's
    own counts (leave-one-out), so being in the target gives it no advantage. If the target is empty, every
    score is 0.
    """
    labelled_docs = select_texts(docs, f"coalesce({in_target}, FALSE) AS in_target")
    unigrams, vocabulary = _count_unigrams(labelled_docs, head_words)
    route = _Route.reaching(unigrams.n_tokens["corpus"] // bucket_tokens + 1, fan_out)
    head_ids = len(unigrams.corpus)
    broadcast_unigrams = docs.sparkSession.sparkContext.broadcast(vars(unigrams))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(batch, _Unigrams(**broadcast_unigrams.value))
            for batch in slice_text_batches(batches, _BLOCK_BYTES)
        )

    def score_documents(stored: pa.Table, totals: pa.Table) -> pa.Table:
        block = _Block(stored.to_batches()[0], route, head_ids)
        return _score_block(
            block,
            totals.sort_by("bucket"),
            _Unigrams(**broadcast_unigrams.value),
            prior_weight,
        )

    blocks = labelled_docs.mapInArrow(
        encode_batches,
        "doc_id ARRAY<BIGINT>, in_target ARRAY<BOOLEAN>, tokens BINARY, rare ARRAY<BIGINT>",
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    blocks = _look_up_rare_words(blocks, vocabulary, head_ids)
    requests = blocks.mapInArrow(
        partial(_count_bigrams, route=route, head_ids=head_ids), _REQUESTS.format("INT")
    )
    totals = _total_requests(requests, route)
    scored = (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score_documents, SCORES)
    )
    return scored.selectExpr("*", "target_loss - background_loss AS score")


def _count_unigrams(docs: DataFrame, head_words: int) -> tuple[_Unigrams, DataFrame]:
    """Return the vocabulary head and a DataFrame of the full vocabulary, with each ``word`` hash and its counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _BLOCK_BYTES):
            words = Words.of(batch["text"])
            target_mask = batch["in_target"].to_numpy(zero_copy_only=False)
            hashes = pa.array(hash_strings(words.vocabulary).view(np.int64))
            vocab_size = len(words.vocabulary)
            # The last row has a null word and counts the end-of-document tokens.
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([hashes, pa.nulls(1, pa.int64())]),
                    "target": np.append(
                        np.bincount(
                            words.ids[target_mask[words.owners]], minlength=vocab_size
                        ),
                        target_mask.sum(),
                    ),
                    "corpus": np.append(
                        np.bincount(words.ids, minlength=vocab_size), len(target_mask)
                    ),
                }
            )

    sum_exprs = named_columns(
        target="coalesce(sum(target), 0)", corpus="coalesce(sum(corpus), 0)"
    )
    counts = materialize(
        docs.mapInArrow(count_words, "word BIGINT, target BIGINT, corpus BIGINT")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    end_token_totals = counts.filter("word IS NULL").agg(*sum_exprs).first()
    token_totals = counts.agg(*sum_exprs).first()
    vocabulary = counts.filter("word IS NOT NULL AND target >= 2")
    vocab_totals = vocabulary.agg(*sum_exprs, count("word").alias("words")).first()
    head = vocabulary.orderBy(desc("target"), "word").limit(head_words).toArrow()

    def get_counts_by_id(model: str) -> np.ndarray:
        unknown_count = (
            token_totals[model] - end_token_totals[model] - vocab_totals[model]
        )
        return np.concatenate(
            [[end_token_totals[model], unknown_count], head[model].to_numpy()]
        )

    hashes = head["word"].to_numpy()
    n_types = vocab_totals["words"] + _FIRST_WORD
    ids = np.argsort(hashes) + _FIRST_WORD
    return (
        _Unigrams(
            np.sort(hashes),
            ids,
            get_counts_by_id("target"),
            get_counts_by_id("corpus"),
            n_types,
            token_totals.asDict(),
        ),
        vocabulary,
    )


def _encode_block(batch: pa.RecordBatch, unigrams: _Unigrams) -> pa.RecordBatch:
    """Encode a batch as one row. Words outside the head are listed in ``rare`` and get local ids after the head's."""
    words = Words.of(batch["text"])
    hashes = hash_strings(words.vocabulary).view(np.int64)
    positions = np.searchsorted(unigrams.hashes, hashes)
    in_head = positions < np.searchsorted(unigrams.hashes, hashes, "right")
    ids = np.empty(len(hashes), "<u4")
    rare_hashes = hashes[~in_head]
    ids[in_head] = unigrams.ids[positions[in_head]]
    ids[~in_head] = len(unigrams.corpus) + np.arange(len(rare_hashes))
    tokens = np.insert(ids[words.ids], lengths_to_offsets(words.lengths)[1:], _BORDER)
    return pa.record_batch(
        {
            "doc_id": to_list_array(batch["doc_id"], [len(batch)]),
            "in_target": to_list_array(batch["in_target"], [len(batch)]),
            "tokens": [_compress(tokens)],
            "rare": to_list_array(rare_hashes, [len(rare_hashes)]),
        }
    )


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers, so that unused high bytes take almost no space."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return pa.compress(byte_planes, "zstd", asbytes=True) + values.size.to_bytes(8)


def _decompress(stored: bytes, dtype: str) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    byte_planes = pa.decompress(
        stored[:-8], itemsize * int.from_bytes(stored[-8:]), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(itemsize, -1).T.ravel().view(dtype)
    )


def _look_up_rare_words(
    blocks: DataFrame, vocabulary: DataFrame, head_ids: int
) -> DataFrame:
    """Replace ``rare`` with ``tail``: the block-local id, hash and counts of each rare word in the vocabulary."""
    rare_words = blocks.selectExpr("block", "posexplode(rare) AS (place, word)")
    tail_expr = f"collect_list(struct(place + {head_ids} AS id, word, target, corpus))"
    tail_by_block = (
        rare_words.join(vocabulary, "word")
        .groupBy("block")
        .agg(*named_columns(tail=tail_expr))
    )
    return blocks.drop("rare").join(materialize(tail_by_block), "block", "left")


class _Block:
    """A decoded block: tokens with their contexts and document indices, and distinct bigrams with their counts."""

    def __init__(self, row: pa.RecordBatch, route: _Route, head_ids: int):
        self.doc_ids = row["doc_id"].flatten()
        self.in_target = row["in_target"].flatten().to_numpy(zero_copy_only=False)
        self.tail = row["tail"].flatten()
        tokens = _decompress(row["tokens"][0].as_py(), "<u4").astype(np.int64)
        self.n_ids = max(head_ids, tokens.max() + 1)
        head_token_ids = np.arange(head_ids)
        self.tokens = self.by_id(head_token_ids, "id", missing=_UNKNOWN)[tokens]
        self.contexts = np.roll(self.tokens, 1)
        self.owners = np.cumsum(self.contexts == _BORDER) - 1
        bigrams, inverse = unique_with_inverse((self.contexts << 32) | self.tokens)
        first, second = self.by_id(head_token_ids, "word")[
            np.stack(np.divmod(bigrams, 2**32))
        ]
        buckets = route.next_stops(
            int(mix_hashes(row["block"].to_numpy().view(np.uint64))[0]),
            np.stack([first, second]),
            0,
        )
        target_counts = np.bincount(
            inverse[self.in_target[self.owners]], minlength=len(bigrams)
        )
        corpus_counts = np.bincount(inverse)
        # Sort equal counts together within each bucket so that they compress well in the shuffle.
        order = np.argsort(
            buckets << 16
            | np.minimum(corpus_counts, 255) << 8
            | np.minimum(target_counts, 255),
            kind="stable",
        )
        self.bigrams = np.stack([first[order], second[order]])
        self.bucket = buckets[order]
        self.target = target_counts[order]
        self.corpus = corpus_counts[order]
        self.index = np.argsort(order)[inverse]

    def by_id(
        self, head_values: np.ndarray, field: str, missing: int = 0
    ) -> np.ndarray:
        """Build a lookup array indexed by token id from ``head_values`` and the given ``field`` of the tail."""
        values = np.full(self.n_ids, missing, np.int64)
        values[: len(head_values)] = head_values
        values[self.tail.field("id").to_numpy()] = self.tail.field(field).to_numpy()
        return values

    def own_counts(self, values: np.ndarray) -> np.ndarray:
        """For each token, count the occurrences of its value within the same document."""
        return count_occurrences((self.owners << 32) | values)


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], route: _Route, head_ids: int
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = _Block(row, route, head_ids)
        counts = (block.target.astype(np.int32), block.corpus.astype(np.int32))
        yield _build_requests(
            row["block"][0].as_py(), block.bucket, block.bigrams, *counts
        )


def _build_requests(
    sender: int, buckets: np.ndarray, bigrams: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    """Build one request per bucket from bigrams sorted by bucket. ``block`` is the sender, which may be a relay."""
    starts, ends = np.array(list(runs(buckets))).T
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "block": np.full(len(starts), sender),
            "bigrams": [
                _compress(bigrams[:, start:end]) for start, end in zip(starts, ends)
            ],
            **{
                model: to_list_array(model_counts, ends - starts)
                for model, model_counts in zip(_MODELS, counts)
            },
        }
    )


def _total_requests(requests: DataFrame, route: _Route, level: int = 1) -> DataFrame:
    """Return the corpus-wide bigram totals for each request at ``level``."""

    def aggregate_counts(bucket_requests: pa.Table) -> pa.Table:
        group = _BigramRequests(bucket_requests)
        return group.answers(group.sums())

    def forward_requests(bucket_requests: pa.Table) -> pa.Table:
        group = _BigramRequests(bucket_requests)
        next_hops, order = group.next_stops(route, level)
        counts = (sums[order].astype(np.int64) for sums in group.sums())
        return pa.table(
            _build_requests(
                group.address, next_hops[order], group.distinct()[:, order], *counts
            )
        )

    def propagate_totals(bucket_requests: pa.Table, totals: pa.Table) -> pa.Table:
        group, totals = _BigramRequests(bucket_requests), totals.sort_by("bucket")
        inverse_order = np.argsort(group.next_stops(route, level)[1])
        return group.answers(
            [
                flatten_list_array(totals[model].combine_chunks())[0][inverse_order]
                for model in _MODELS
            ]
        )

    if level == route.levels:
        return requests.groupBy("bucket").applyInArrow(aggregate_counts, _TOTALS)
    relays = materialize(requests).groupBy("bucket")
    downstream_totals = _total_requests(
        relays.applyInArrow(forward_requests, _REQUESTS.format("BIGINT")),
        route,
        level + 1,
    )
    return relays.cogroup(downstream_totals.groupBy("block")).applyInArrow(
        propagate_totals, _TOTALS
    )


class _BigramRequests:
    """The requests for one bucket or relay. ``index`` maps each bigram to its position among the distinct bigrams."""

    def __init__(self, requests: pa.Table):
        self.requests = requests
        self.address = requests["bucket"][0].as_py()
        self.bigrams = np.hstack(
            [
                _decompress(payload, "<i8").reshape(2, -1)
                for payload in requests["bigrams"].to_pylist()
            ]
        )
        self.index = unique_with_inverse(
            (unique_with_inverse(self.bigrams[0])[1] << 32)
            | unique_with_inverse(self.bigrams[1])[1]
        )[1]

    def distinct(self) -> np.ndarray:
        bigrams = np.empty((2, self.index.max() + 1), np.int64)
        bigrams[:, self.index] = self.bigrams
        return bigrams

    def next_stops(self, route: _Route, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the next hop for each distinct bigram and the order in which the bigrams are sent."""
        next_hops = route.next_stops(self.address, self.distinct(), level)
        return next_hops, np.argsort(next_hops, kind="stable")

    def sums(self) -> list[np.ndarray]:
        return [
            np.bincount(
                self.index, flatten_list_array(self.requests[model].combine_chunks())[0]
            )
            for model in _MODELS
        ]

    def answers(self, totals: list[np.ndarray]) -> pa.Table:
        lengths = self.requests["corpus"].combine_chunks().value_lengths().to_numpy()
        columns = {
            model: to_list_array(model_totals.astype(np.float32)[self.index], lengths)
            for model, model_totals in zip(_MODELS, totals)
        }
        return pa.table(
            {
                "bucket": self.requests["bucket"],
                "block": self.requests["block"],
                **columns,
            }
        )


def _score_block(
    block: _Block, totals: pa.Table, unigrams: _Unigrams, prior_weight: float
) -> pa.Table:
    doc_lengths = np.bincount(block.owners)
    doc_token_counts, doc_context_counts, doc_bigram_counts = map(
        block.own_counts, (block.tokens, block.contexts, block.index)
    )

    def get_leave_one_out_size(model: str, doc_in_model: np.ndarray) -> np.ndarray:
        return unigrams.n_tokens[model] - doc_in_model * doc_lengths

    def compute_loss(
        model: str, head_counts: np.ndarray, doc_in_model: np.ndarray
    ) -> np.ndarray:
        counts = block.by_id(head_counts, model)
        target_size = get_leave_one_out_size("target", block.in_target)
        scale = (
            target_size / np.maximum(get_leave_one_out_size(model, doc_in_model), 1)
        )[block.owners]
        token_in_model = doc_in_model[block.owners]
        unigram_probs = (
            scale * (counts[block.tokens] - token_in_model * doc_token_counts) + 1
        ) / (target_size[block.owners] + unigrams.n_types)
        bigram_counts = np.maximum(
            flatten_list_array(totals[model].combine_chunks())[0][block.index]
            - token_in_model * doc_bigram_counts,
            0,
        )
        context_counts = counts[block.contexts] - token_in_model * doc_context_counts
        token_probs = (scale * bigram_counts + prior_weight * unigram_probs) / (
            scale * context_counts + prior_weight
        )
        return np.bincount(block.owners, -np.log2(token_probs)) / doc_lengths

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_target": block.in_target,
            "n_tokens": doc_lengths,
            "target_loss": compute_loss("target", unigrams.target, block.in_target),
            "background_loss": compute_loss(
                "corpus", unigrams.corpus, np.ones(len(doc_lengths), bool)
            ),
        }
    )
