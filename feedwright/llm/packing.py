"""Pack documents into token sequences in order, choosing cut points by dynamic programming.

Tokens are concatenated into a stream ordered by ``doc_id``. Ending a sequence has no penalty at a document
boundary, a small one at a sentence boundary, and a larger one inside a long sentence. The selected cuts
minimise total padding plus penalties. The best predecessor of each cut is a sliding-window minimum,
computed in amortised constant time with a monotonic queue.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.llm.batches import (
    lengths_to_offsets,
    release_memory,
    slice_text_batches,
)
from feedwright.llm.corpus import select_texts
from feedwright.llm.shards import assign_ordered_shards
from feedwright.llm.tokens import TokenStream, WordCachingTokenizer, read_tokenizer

SHARD_BYTES = 48 * 2**20
PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length, end-of-document token id, and cut penalties measured in padding tokens."""

    max_tokens: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    truncation_penalty: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack ``docs`` into sequences, returning one row per document chunk.

    Each row holds the ``doc_id``, the chunk's ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit integers.

    Every token belongs to exactly one chunk. An empty text yields only the end-of-document token, null ids sort
    first, and rows with the same id are packed consecutively. Shards of about ``shard_bytes`` of text are packed
    in parallel, and the last sequence of each may be short. Sequence ids increase with ``doc_id`` but are not
    contiguous. The layout is deterministic and independent of the input partitioning.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(docs.sparkSession, tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCachingTokenizer(tokenizer_broadcast.value, config.end_id)
        for shard, shard_batches in groupby(
            slice_text_batches(batches), key=lambda batch: batch["shard"][0].as_py()
        ):
            streams = (
                (batch["doc_id"], tokenizer.encode(batch["text"]))
                for batch in shard_batches
            )
            yield from _pack_shard(streams, config, first_sequence=shard << 32)
        tokenizer.forget_words()
        release_memory()

    return assign_ordered_shards(select_texts(docs), shard_bytes).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def choose_cuts(
    positions: list[int], penalties: list[int], max_tokens: int
) -> list[int]:
    """Return the minimum-cost cut points among ``positions``.

    ``positions`` must start at 0, end at the final cut and have no gap larger than ``max_tokens``.
    Cutting at j after i costs ``max_tokens - (positions[j] - positions[i]) + penalties[j]``, so the best
    i minimises ``cost[i] + positions[i]`` within the ``max_tokens`` window. Ties go to the later position.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, 0, 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        window_min, _, predecessors[index] = queue[0]
        value = window_min + max_tokens + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _pack_shard(
    streams: Iterable[tuple[pa.Array, TokenStream]],
    config: PackingConfig,
    first_sequence: int,
) -> Iterator[pa.RecordBatch]:
    """Pack a shard batch by batch. The last sequence of each batch is buffered and repacked with the next batch."""
    pending = None
    for doc_ids, stream in streams:
        pending = (
            _Pending.of(doc_ids, stream)
            if pending is None
            else pending.extended(doc_ids, stream)
        )
        cuts = pending.cuts(config)[:-1]
        if len(cuts) > 1:
            yield pending.pieces(cuts, first_sequence)
            first_sequence += len(cuts) - 1
            pending = pending.after(cuts[-1])
    if pending is not None:
        yield pending.pieces(pending.cuts(config), first_sequence)


@dataclass(frozen=True)
class _Pending:
    """Buffer of tokens that have not been packed yet.

    ``borders`` holds each document's start offset (negative if partially packed), followed by the buffer's end offset.
    """

    doc_ids: pa.Array
    ids: np.ndarray
    borders: np.ndarray
    sentence_ends: np.ndarray

    @classmethod
    def of(cls, doc_ids: pa.Array, stream: TokenStream) -> "_Pending":
        return cls(
            doc_ids,
            stream.ids,
            lengths_to_offsets(stream.lengths),
            stream.sentence_ends,
        )

    def extended(self, doc_ids: pa.Array, stream: TokenStream) -> "_Pending":
        offset = len(self.ids)
        return _Pending(
            pa.concat_arrays([self.doc_ids, doc_ids]),
            np.concatenate([self.ids, stream.ids]),
            np.concatenate([self.borders, offset + np.cumsum(stream.lengths)]),
            np.concatenate([self.sentence_ends, offset + stream.sentence_ends]),
        )

    def after(self, cut: int) -> "_Pending":
        first_doc = int(np.searchsorted(self.borders, cut, "right")) - 1
        sentence_ends = self.sentence_ends[self.sentence_ends > cut] - cut
        return _Pending(
            self.doc_ids[first_doc:],
            self.ids[cut:],
            self.borders[first_doc:] - cut,
            sentence_ends,
        )

    def cuts(self, config: PackingConfig) -> np.ndarray:
        penalties = np.full(len(self.ids) + 1, -1, np.int32)
        penalties[self.sentence_ends] = config.sentence_penalty
        penalties[np.maximum(self.borders, 0)] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        step = max(1, config.max_tokens // 64)
        for gap in np.flatnonzero(
            np.diff(boundaries) > min(config.truncation_penalty, config.max_tokens)
        ):
            penalties[boundaries[gap] + step : boundaries[gap + 1] : step] = (
                config.truncation_penalty
            )
        positions = np.flatnonzero(penalties >= 0)
        return np.array(
            choose_cuts(
                positions.tolist(), penalties[positions].tolist(), config.max_tokens
            )
        )

    def pieces(self, cuts: np.ndarray, first_sequence: int) -> pa.RecordBatch:
        chunk_offsets = np.union1d(
            cuts, self.borders[(self.borders > 0) & (self.borders < cuts[-1])]
        )
        starts = chunk_offsets[:-1]
        doc_indices, sequence_indices = (
            np.searchsorted(boundaries, starts, "right") - 1
            for boundaries in (self.borders, cuts)
        )
        buffers = [
            None,
            pa.py_buffer((4 * chunk_offsets).astype(np.int32)),
            pa.py_buffer(self.ids),
        ]
        return pa.record_batch(
            {
                "doc_id": self.doc_ids.take(doc_indices),
                "start": starts - self.borders[doc_indices],
                "length": np.diff(chunk_offsets),
                "doc_tokens": np.diff(self.borders)[doc_indices],
                "sequence_id": first_sequence + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            }
        )
