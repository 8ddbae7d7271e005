"""Exact substring deduplication: remove every repeated substring of a given length, using sparse suffix arrays.

Each window of that length has an anchor (minimizer), the position of its smallest fingerprint. The anchor
depends only on the window's bytes, so identical windows have it at the same offset. Only suffixes at anchors
with a repeated fingerprint are sorted, and they are partitioned by fingerprint. Each task sorts its suffixes,
and the reversed text preceding them, with deep-shallow sorting. Two windows are identical if their anchors
share enough bytes in both directions, as given by the longest common prefixes (LCP) of adjacent entries in
the two arrays.

To handle skew, the suffixes of a very frequent fingerprint are split across tasks. Those tasks also emit a
128-bit digest of each distinct window, so that duplicates in different tasks are still detected.

A longer window reuses the anchor of the shorter window it starts with, so one sort serves both lengths.
Texts are keyed by digest and deduplicated before their suffixes are extracted.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import (
    to_list_array,
    map_group_batches,
    mix_hashes,
    run_start_mask,
    unique_with_inverse,
    slice_text_batches,
)
from feedwright.llm.corpus import digest
from feedwright.llm.suffix_sort import rank_strings
from feedwright.operators.joins import lookup_join
from feedwright.workspace import materialize

MIN_BYTES = 400
# Fifty words of prose are often under 400 bytes, but rarely under 200.
FLAG_BYTES = 200
SUFFIXES_PER_GROUP = 1024
# A suffix emits one digest per window, totalling many times its own size, so digests need more groups.
_DIGEST_GROUPS_PER_PART = 64

# Nearby occurrences, e.g. in a run of one byte, are merged into the first; ``reach`` is the distance to the last.
_OCCURRENCES_FIELD = "places ARRAY<STRUCT<key: BINARY, at: INT, reach: INT>>"
# An anchor's context, the minimum distance from a window start to the anchor (``nearest``), and the
# occurrences within one batch that share both.
_SUFFIXES_SCHEMA = f"fingerprint BIGINT, parts BIGINT, before BINARY, after BINARY, nearest BIGINT, {_OCCURRENCES_FIELD}"
# For a given window ``length``, a row holds either a span (``first`` to ``last``, relative to each occurrence)
# or the digests to compare within a ``group``.
_MATCHES_SCHEMA = f"{_OCCURRENCES_FIELD}, length INT, first INT, last INT, group BIGINT, digests ARRAY<BINARY>"
_OCCURRENCES_ARROW_TYPE = pa.list_(
    pa.struct({"key": pa.binary(), "at": pa.int32(), "reach": pa.int32()})
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
    flag_bytes: int | None = None,
) -> DataFrame:
    """Remove repeated substrings from each document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the remaining bytes as ``kept``.

    Each text is processed in full as UTF-8 bytes. A byte is removed if it is covered by a substring of ``min_bytes``
    bytes that also occurs at another position, in the same document or any other. No copy is retained, so duplicate
    rows all lose their text. Spans are maximal and may split a multi-byte character, which is why ``kept`` is binary.
    ``suffixes_per_group`` limits the suffixes per fingerprint in a task and does not affect the result.

    If a smaller ``flag_bytes`` is given, ``n_flagged`` counts the bytes that would be removed at that length. This
    identifies documents that share a passage too short to be removed, and shows the impact of a lower threshold.
    """
    lengths = sorted({min_bytes, flag_bytes or min_bytes})
    if lengths[0] < 8 or lengths[-1] > min_bytes:
        raise ValueError(
            "Repeats must be at least 8 bytes long, and flagged ones no longer than removed ones"
        )
    text_expr = "BINARY(coalesce(text, ''))"
    keyed_docs = docs.select(
        *named_columns(doc_id="BIGINT(doc_id)", key=digest(text_expr), text=text_expr)
    )
    suffixes = _find_candidate_suffixes(
        keyed_docs.filter(f"length(text) >= {lengths[0]}").drop("doc_id"),
        lengths,
        suffixes_per_group,
    )
    agg_exprs = named_columns(
        spans=f"sort_array(collect_list(IF(length = {min_bytes}, struct(start, end), NULL)))",
        n_flagged=f"sum(IF(length = {lengths[0]}, end - start, 0))",
    )
    spans_by_key = (
        _merge_spans(_find_repeated_spans(suffixes, lengths))
        .groupBy("key")
        .agg(*agg_exprs)
    )
    spans_by_key = materialize(
        spans_by_key.selectExpr(
            "hex(key) AS name",
            "spans.start AS starts",
            "spans.end AS ends",
            "n_flagged",
        )
    )
    docs_with_spans = lookup_join(
        keyed_docs.selectExpr("doc_id", "text", "hex(key) AS name"),
        spans_by_key,
        "name",
    ).selectExpr(
        "doc_id",
        "text",
        "coalesce(starts, array()) AS starts",
        "coalesce(ends, array()) AS ends",
        "n_flagged",
    )
    slice_lambda = "(a, b) -> string(substr(body, a + 1, b - a))"
    retained_segments = f"zip_with(array_prepend(ends, 0), array_append(starts, length(body)), {slice_lambda})"
    return docs_with_spans.selectExpr(
        "doc_id",
        "CAST(length(text) AS BIGINT) AS n_bytes",
        "zip_with(starts, ends, (a, b) -> named_struct('start', a, 'end', b)) AS spans",
        f"transform(array(text), body -> binary(concat_ws('', {retained_segments})))[0] AS kept",
        *(["coalesce(n_flagged, 0) AS n_flagged"] if flag_bytes else []),
    )


def _select_anchors(
    text: bytes, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor positions, their fingerprints and the start offset of each anchor's first window.

    The total window count is appended to the start offsets.
    """
    fingerprints = mix_hashes(np.ndarray(len(text) - 7, "<u8", text, strides=1))
    width = 8
    while 2 * width <= min_bytes // 4:
        fingerprints = (
            fingerprints[:-width] * np.uint64(0x2545F4914F6CDD1D + 2 * width)
            + fingerprints[width:]
        )
        width *= 2
    # Store the position in the low bits so that ties between fingerprints resolve to the leftmost one.
    minima = (fingerprints >> 32 << 32) | np.arange(len(fingerprints), dtype=np.uint64)
    covered = 1
    window_size = min_bytes - width + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts = np.flatnonzero(run_start_mask(minima))
    anchors = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
    return (
        anchors,
        fingerprints[anchors].view(np.int64),
        np.append(window_starts, len(minima)),
    )


def _find_candidate_suffixes(
    docs: DataFrame, lengths: list[int], suffixes_per_group: int
) -> DataFrame:
    """Return the text ``before`` and ``after`` each anchor with a repeated fingerprint, limited to its windows."""
    min_length, max_length = lengths[0], lengths[-1]

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = [
                _select_anchors(text, min_length)[1]
                for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [len(values) for values in fingerprints]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "fingerprint": np.concatenate(fingerprints),
                }
            )

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            occurrences_by_suffix = defaultdict(list)
            for row in batch.to_pylist():
                text, part_counts = row["text"], dict(
                    zip(row["fingerprints"], row["parts"])
                )
                anchors, fingerprints, window_starts = (
                    values.tolist() for values in _select_anchors(text, min_length)
                )
                for anchor, fingerprint, window_start, next_start in zip(
                    anchors, fingerprints, window_starts, window_starts[1:]
                ):
                    if fingerprint in part_counts:
                        before = text[window_start:anchor]
                        after = text[anchor : next_start - 1 + max_length]
                        occurrences = occurrences_by_suffix[
                            fingerprint,
                            part_counts[fingerprint],
                            before,
                            after,
                            anchor - next_start + 1,
                        ]
                        key, start, reach = (
                            occurrences[-1] if occurrences else (None, 0, 0)
                        )
                        if (
                            key == row["key"]
                            and 0 < anchor - start - reach <= min_length
                        ):
                            occurrences[-1] = (key, start, anchor - start)
                        else:
                            occurrences += [(row["key"], anchor, 0)] * min(
                                row["copies"], 2
                            )
            if occurrences_by_suffix:
                columns = dict(
                    zip(
                        ("fingerprint", "parts", "before", "after", "nearest"),
                        zip(*occurrences_by_suffix),
                    )
                )
                yield pa.record_batch(
                    columns
                    | {
                        "places": pa.array(
                            list(occurrences_by_suffix.values()),
                            _OCCURRENCES_ARROW_TYPE,
                        )
                    }
                )

    fingerprints_df = materialize(
        docs.mapInArrow(compute_fingerprints, "key BINARY, fingerprint BIGINT")
    )
    repeated_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(*named_columns(n="count(*)"))
        .filter("n > 1")
    )
    repeated_df = materialize(
        repeated_df.selectExpr(
            "fingerprint", f"ceil(n / {suffixes_per_group}) AS parts"
        )
    )
    candidates_df = fingerprints_df.join(repeated_df, "fingerprint").groupBy("key")
    candidates_df = candidates_df.agg(
        *named_columns(found="collect_set(struct(fingerprint, parts))")
    )
    candidates_df = materialize(
        candidates_df.selectExpr(
            "key", "found.fingerprint AS fingerprints", "found.parts AS parts"
        )
    )
    distinct_docs = docs.groupBy("key").agg(
        *named_columns(text="first(text)", copies="count(*)")
    )
    return distinct_docs.join(candidates_df, "key").mapInArrow(
        extract_suffixes, _SUFFIXES_SCHEMA
    )


def _find_repeated_spans(suffixes: DataFrame, lengths: list[int]) -> DataFrame:
    compare_suffixes, match_digests = (
        partial(func, lengths=lengths) for func in (_compare_suffixes, _match_digests)
    )
    # The salt does not depend on row order within a task, so a retried task partitions its rows the same way.
    salt = "pmod(xxhash64(before, after, spark_partition_id()), parts)"
    salted_suffixes = suffixes.selectExpr(
        "*", f"xxhash64(fingerprint, {salt}) AS group"
    )
    matches = materialize(
        map_group_batches(salted_suffixes, "group", compare_suffixes, _MATCHES_SCHEMA)
    )
    # Every part emits digests for the windows inside a common passage. One copy is enough, so deduplicate them.
    digests = matches.filter("group IS NOT NULL")
    digests = (
        digests.filter("size(places) = 0")
        .distinct()
        .union(digests.filter("size(places) > 0"))
    )
    cross_group_matches = map_group_batches(
        digests, "group", match_digests, _MATCHES_SCHEMA
    )
    spans = (
        matches.filter("group IS NULL")
        .union(cross_group_matches)
        .selectExpr("inline(places)", "length", "first", "last")
    )
    return spans.selectExpr(
        "key", "length", "at + first AS start", "at + reach + last AS end"
    )


def _compare_suffixes(batch: pa.RecordBatch, lengths: list[int]) -> pa.RecordBatch:
    before = batch["before"].to_pylist()
    after = batch["after"].to_pylist()
    left_ranks, left_lcp = rank_strings([text[::-1] for text in before])
    right_ranks, right_lcp = rank_strings(after)
    max_offsets = np.array([len(text) for text in before])
    after_lengths = np.array([len(text) for text in after])
    reaches = pc.list_element(batch["places"], 0).field("reach").to_numpy()
    has_duplicates = (batch["places"].value_lengths().to_numpy() > 1) | (reaches > 0)
    is_split = batch["parts"].to_numpy() > 1

    match_batches = []
    for length in lengths:
        min_offsets = np.maximum(batch["nearest"].to_numpy(), length - after_lengths)
        # A window is identified by its offset before the anchor and its LCP intervals in the two suffix arrays.
        span_starts = np.zeros(len(batch), np.int32)
        span_ends = np.zeros(len(batch), np.int32)
        split_windows = []
        for offset in range(min_offsets.min(), max_offsets.max() + 1):
            rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            left_interval = np.cumsum(left_lcp < offset)[left_ranks[rows]]
            right_interval = np.cumsum(right_lcp < length - offset)[right_ranks[rows]]
            window_ids = unique_with_inverse(left_interval << 32 | right_interval)[1]
            is_repeated = (np.bincount(window_ids)[window_ids] > 1) | has_duplicates[
                rows
            ]
            matched = rows[is_repeated]
            span_starts[matched], span_ends[matched] = -offset, np.maximum(
                span_ends[matched], length - offset
            )
            if len(split_indices := np.flatnonzero(is_split[rows])):
                split_indices = split_indices[
                    np.unique(window_ids[split_indices], return_index=True)[1]
                ]
                split_windows.append(
                    (offset, rows[split_indices], is_repeated[split_indices])
                )
        matched = np.flatnonzero(span_ends)
        match_batches.append(
            _build_match_batch(
                batch["places"].take(matched),
                length,
                first=span_starts[matched],
                last=span_ends[matched],
            )
        )
        if split_windows:
            match_batches.append(
                _partition_windows_by_digest(batch, split_windows, length)
            )
    return pa.concat_batches(match_batches)


def _partition_windows_by_digest(
    batch: pa.RecordBatch, split_windows: list[tuple], length: int
) -> pa.RecordBatch:
    """Partition the distinct windows of split fingerprints by digest, with occurrences for those not yet removed."""
    suffixes = batch.to_pylist()
    groups = defaultdict(lambda: ([], []))
    for offset, rows, removed_mask in split_windows:
        for row, is_removed in zip(rows.tolist(), removed_mask.tolist()):
            suffix = suffixes[row]
            before = suffix["before"]
            occurrence = suffix["places"][0]
            window_digest = xxhash.xxh3_128_digest(
                before[len(before) - offset :] + suffix["after"][: length - offset]
            )
            group = suffix["fingerprint"] ^ (
                int.from_bytes(window_digest[:7])
                % (suffix["parts"] * _DIGEST_GROUPS_PER_PART)
            )
            occurrences, digests = groups[group, is_removed]
            digests.append(window_digest)
            if not is_removed:
                occurrences.append((occurrence["key"], occurrence["at"] - offset, 0))
    occurrences, digests = zip(*groups.values())
    return _build_match_batch(
        pa.array(occurrences, _OCCURRENCES_ARROW_TYPE),
        length,
        group=[group for group, _ in groups],
        digests=digests,
    )


def _match_digests(batch: pa.RecordBatch, lengths: list[int]) -> pa.RecordBatch:
    match_batches = []
    for length in lengths:
        length_batch = batch.filter(batch["length"].to_numpy() == length)
        digest_ids = (
            length_batch["digests"].flatten().dictionary_encode().indices.to_numpy()
        )
        has_occurrence = np.repeat(
            length_batch["places"].value_lengths().to_numpy() > 0,
            length_batch["digests"].value_lengths().to_numpy(),
        )
        occurrences = (
            length_batch["places"]
            .flatten()
            .filter(np.bincount(digest_ids)[digest_ids[has_occurrence]] > 1)
        )
        match_batches.append(
            _build_match_batch(
                to_list_array(occurrences, [len(occurrences)]),
                length,
                first=[0],
                last=[length],
            )
        )
    return pa.concat_batches(match_batches)


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY key, length ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_run_starts = spans.distinct().selectExpr(
        "*", f"IF(start <= max(end) OVER ({window_spec} 1 PRECEDING), 0, 1) AS opens"
    )
    with_run_ids = with_run_starts.selectExpr(
        "*", f"sum(opens) OVER ({window_spec} CURRENT ROW) AS run"
    )
    return (
        with_run_ids.groupBy("key", "length", "run")
        .agg(*named_columns(start="min(start)", end="max(end)"))
        .drop("run")
    )


def _build_match_batch(occurrences: pa.Array, length: int, **columns) -> pa.RecordBatch:
    """Build a record batch with ``_MATCHES_SCHEMA``, filling omitted columns with nulls."""
    types = {
        "first": pa.int32(),
        "last": pa.int32(),
        "group": pa.int64(),
        "digests": pa.list_(pa.binary()),
    }
    arrays = {
        name: pa.array(columns.get(name, [None] * len(occurrences)), dtype)
        for name, dtype in types.items()
    }
    lengths = np.full(len(occurrences), length, np.int32)
    return pa.record_batch(
        {
            "places": occurrences.cast(_OCCURRENCES_ARROW_TYPE),
            "length": lengths,
            **arrays,
        }
    )
