"""Helpers for processing Arrow batches: size-bounded slicing, word tokenization, hashing and ragged arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

SLICE_BYTES = 2**21
SLICE_ROWS = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``text``, or one oversized text."""
    for batch in batches:
        end_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[1:]
        for start, end in runs(end_offsets // max_bytes):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory at the end of a task. The Python worker is reused, and the JVM may need the memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_group_batches(
    df: DataFrame, key_column: str, function: Callable, schema: str
) -> DataFrame:
    """Apply ``function`` to batches that each contain many complete groups of the bigint ``key_column``.

    The caller must keep groups small. For tiny groups this is much cheaper than one call per group.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, SLICE_ROWS)
            for batch in batches
            for offset in range(0, len(batch), SLICE_ROWS)
        )
        yield from map(function, rebatch_by_group(slices, key_column))
        release_memory()

    return (
        df.repartition(key_column)
        .sortWithinPartitions(key_column)
        .mapInArrow(map_partition, schema)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key_column`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end index of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices that reconstruct the input."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return values[order[is_run_start]], inverse


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    inverse = unique_with_inverse(values)[1]
    return np.bincount(inverse)[inverse]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values, lengths) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive segments of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string column, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    raw_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> 29)


@dataclass
class Words:
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace. ``owners`` holds each word's text index, ``lengths`` each text's word count."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        row_idx = np.repeat(
            np.arange(len(texts)), token_lists.value_lengths().to_numpy()
        )[is_nonempty]
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row_idx,
            np.bincount(row_idx, minlength=len(texts)),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def ngrams(self, n: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        hashes = self.hashes if hashes is None else hashes
        ngram_hashes = mix_hashes(hashes)
        for offset in range(1, n):
            ngram_hashes[:-offset] += hashes[offset:] * (
                self.owners[offset:] == self.owners[:-offset]
            )
            ngram_hashes = mix_hashes(ngram_hashes)
        return ngram_hashes
