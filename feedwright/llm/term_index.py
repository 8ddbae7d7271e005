"""Build an inverted index of a corpus, with term frequencies per language and source.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import (
    Words,
    to_list_array,
    run_start_mask,
    get_string_buffers,
    slice_text_batches,
)
from feedwright.llm.corpus import TEXT_EXPR
from feedwright.operators.joins import get_shuffle_partitions

WIDE_POSTINGS = 64
_MAX_BUFFERED_COUNTS = 2**20

# Maps term bytes to their normalized form and delimiters to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        (
            byte
            if byte > 0x7F
            else byte | 0x20 if chr(byte) in string.ascii_letters else 0x20
        )
        for byte in range(256)
    ],
    np.uint8,
)
_POSTINGS_SCHEMA = "lang STRING, term STRING, documents BIGINT, sources ARRAY<STRING>, counts ARRAY<BIGINT>"


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings."""
    label_exprs = (
        f"make_valid_utf8(coalesce(CAST({name} AS STRING), '')) AS {name}"
        for name in ("lang", "source")
    )
    return docs.selectExpr(*label_exprs, f"{TEXT_EXPR} AS text")


def index_terms(
    docs: DataFrame, min_documents: int, wide_postings: int = WIDE_POSTINGS
) -> DataFrame:
    """Return one row per ``(lang, term, source)`` with its ``count`` and the language-wide ``lang_count``.

    Terms must appear in at least ``min_documents`` rows of their language. Each task pre-aggregates its counts
    and emits a term's posting list as one row. Lists with more than ``wide_postings`` sources are salted and
    aggregated by source first, to avoid the skew of shuffling every task's long lists to a single task.
    """
    # Sorting lets a task finish counting each language and source before it has to flush its buffer.
    postings = (
        select_labelled_texts(docs)
        .sortWithinPartitions("lang", "source")
        .mapInArrow(_count_terms, _POSTINGS_SCHEMA)
    )
    # A wide list already meets min_documents. Send its document frequency to each of its salts, and to salt 0
    # with a zero count, so that the term passes the filter in all of them.
    is_wide_expr = (
        f"size(sources) > {int(wide_postings)} AND documents >= {int(min_documents)}"
    )
    salted_postings = (
        postings.selectExpr("*", f"{is_wide_expr} AS is_wide")
        .selectExpr(
            "*", "explode(IF(is_wide, sequence(0, size(sources)), array(0))) AS part"
        )
        .selectExpr(
            "lang",
            "term",
            f"IF(part = 0, 0, 1 + pmod(xxhash64(sources[part - 1]), {get_shuffle_partitions(docs)})) AS salt",
            "documents",
            "IF(is_wide, slice(sources, greatest(part, 1), 1), sources) AS sources",
            "IF(is_wide, array(coalesce(get(counts, part - 1), 0L)), counts) AS counts",
        )
        .repartition("lang", "term", "salt")
        .selectExpr(
            "lang",
            "term",
            "salt",
            "documents",
            "counts",
            "posexplode(sources) AS (at, source)",
        )
    )
    frequent_terms = (
        salted_postings.groupBy("lang", "term", "salt", "source")
        .agg(
            *named_columns(
                count="sum(counts[at])", documents="sum(IF(at = 0, documents, 0))"
            )
        )
        .selectExpr(
            "*",
            f"sum(documents) OVER (PARTITION BY term, lang, salt) >= {int(min_documents)} AS is_kept",
        )
        .filter("is_kept AND count > 0")
    )
    term_counts = (
        frequent_terms.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(*named_columns(count="sum(count)"))
    )
    return term_counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY term, lang) AS lang_count"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts: list[pa.RecordBatch] = []
    current_lang = None
    for batch in slice_text_batches(batches):
        languages = batch["lang"].dictionary_encode()
        for code, lang in enumerate(languages.dictionary.to_pylist()):
            if buffered_counts and (
                lang != current_lang
                or sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS
            ):
                yield _aggregate_by_term(current_lang, buffered_counts)
                buffered_counts = []
            current_lang = lang
            if len(
                counts := _count_by_source(
                    batch.filter(languages.indices.to_numpy() == code)
                )
            ):
                buffered_counts.append(counts)
    if buffered_counts:
        yield _aggregate_by_term(current_lang, buffered_counts)


def _count_by_source(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the term frequency (``count``) and document frequency (``documents``) per ``source`` and ``term``."""
    data, offsets = get_string_buffers(batch["text"])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(_BYTE_NORMALIZATION_TABLE[data]),
    ]
    words = Words.of(pa.Array.from_buffers(pa.large_string(), len(batch), buffers))
    doc_term_keys, counts = np.unique(
        words.owners << 32 | words.ids, return_counts=True
    )
    sources = batch["source"].dictionary_encode()
    source_codes = sources.indices.to_numpy()[doc_term_keys >> 32]
    source_codes, term_codes, counts, doc_counts = _sum_cells(
        source_codes, doc_term_keys & 0xFFFFFFFF, counts, np.ones_like(counts)
    )
    key_columns = {
        "source": sources.dictionary.take(source_codes),
        "term": words.vocabulary.take(term_codes).cast(pa.string()),
    }
    return pa.record_batch(key_columns | {"count": counts, "documents": doc_counts})


def _aggregate_by_term(
    lang: str, buffered_counts: list[pa.RecordBatch]
) -> pa.RecordBatch:
    """Aggregate one language's ``_count_by_source`` results into ``_POSTINGS_SCHEMA`` rows."""
    batch = pa.concat_batches(buffered_counts)
    terms = batch["term"].dictionary_encode()
    sources = batch["source"].dictionary_encode()
    columns = (terms.indices, sources.indices, batch["count"], batch["documents"])
    term_codes, source_codes, counts, doc_counts = _sum_cells(
        *(column.to_numpy() for column in columns)
    )
    sources_per_term = np.bincount(term_codes)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(sources_per_term)),
            "term": terms.dictionary,
            "documents": np.add.reduceat(
                doc_counts, np.flatnonzero(run_start_mask(term_codes))
            ),
            "sources": to_list_array(
                sources.dictionary.take(source_codes), sources_per_term
            ),
            "counts": to_list_array(counts, sources_per_term),
        }
    )


def _sum_cells(
    rows: np.ndarray, columns: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum duplicate sparse matrix entries. Return rows, columns and each summed ``values`` array in row-major order."""
    packed_keys = rows.astype(np.int64) << 32 | columns
    order = np.argsort(packed_keys)
    starts = np.flatnonzero(run_start_mask(packed_keys[order]))
    return (
        rows[order[starts]],
        columns[order[starts]],
        *(np.add.reduceat(value[order], starts) for value in values),
    )
