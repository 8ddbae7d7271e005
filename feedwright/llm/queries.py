"""Predefined jobs over a directory of ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``."""

import os

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import literal, named_columns
from feedwright.llm.conversation_trie import (
    ConversationTrie,
    build_trie,
    with_end_digests,
)
from feedwright.llm.corpus import broadcast_if_small, read_table
from feedwright.llm.decontamination import build_contamination_report
from feedwright.llm.language_id import identify_languages, train_language_model
from feedwright.llm.line_dedup import remove_common_lines
from feedwright.llm.lm_scoring import cross_entropy_difference
from feedwright.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from feedwright.llm.packing import pack_documents
from feedwright.llm.pii import find_pii, train_pii_model
from feedwright.llm.quality_classifier import score_quality, train_classifier
from feedwright.llm.quality_rules import BASE_THRESHOLDS, apply_rules
from feedwright.llm.repeated_substrings import FLAG_BYTES, remove_repeated_substrings
from feedwright.llm.source_divergence import audit_sources
from feedwright.llm.warc import read_archives, write_archives
from feedwright.workspace import Workspace, materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_CUTOFF = 0.3


def get_default_tokenizer() -> str:
    """Return the tokenizer path under the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the documents labelled good and the whole corpus."""
    target_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    target_ids = broadcast_if_small(
        materialize(target_ids).selectExpr("doc_id", "TRUE AS good")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(docs.join(target_ids, "doc_id", "left"), "good")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, training on 75% of the ids and marking the rest ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _holdout_condition(4, 2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(f"NOT {held_out}"))
    )
    mixture = "array_join(transform(languages, l -> format_string('%s:%.3f', l.lang, l.share)), ',') AS mixture"
    return predictions.selectExpr(
        "doc_id",
        f"coalesce({held_out}, FALSE) AS held_out",
        "lang_pred",
        "score",
        mixture,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return describe_pieces(
        pack_documents(
            read_table(spark, data_dir, "documents"), get_default_tokenizer()
        )
    )


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a CRC-32 checksum."""
    checksum = "crc32(ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels of 80% of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _holdout_condition(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {held_out}")
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, train_classifier(docs, labels)).selectExpr(
        "doc_id",
        f"coalesce({held_out}, FALSE) AS held_out",
        "score",
        f"IF(score >= {QUALITY_CUTOFF}D, 1, 0) AS predicted",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back. A corrupt record fails the job."""
    archive_dir = Workspace(spark).path("archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).filter(
        "IF(error IS NULL, TRUE, raise_error(concat(file, ': ', error)))"
    )
    is_revisit = "record_type = 'revisit'"
    header_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return records.select(
        *named_columns(
            page_id="CAST(headers['page-id'] AS BIGINT)",
            payload_bytes=f"IF({is_revisit}, CAST(http_headers['content-length'] AS BIGINT), length(payload))",
            payload_digest=f"IF({is_revisit}, {header_digest}, sha2(payload, 256))",
            record_type="record_type",
            refers_to="CAST(headers['refers-to-page-id'] AS BIGINT)",
        )
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule, and whether it passes all rules."""
    base_rule_names = ", ".join(literal(rule.name) for rule in BASE_THRESHOLDS)
    return apply_rules(read_table(spark, data_dir, "documents")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"arrays_overlap(failed_rules, array({base_rule_names})) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and the benchmark items they match."""
    report = build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "CAST(size(near_item_ids) AS BIGINT) AS n_near_items",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents that share at least 90% of their three-word shingles."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=90),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the spans marked ``certain``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents")
    counts = [
        f"CAST(size(filter(spans, s -> s.certain AND s.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = (
        f"sha2({format_spans('filter(spans, s -> s.certain)')}, 256) AS base_sha256"
    )
    return find_pii(docs, train_pii_model(docs)).selectExpr(
        "doc_id", *counts, digest, f"{format_spans('spans')} AS spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by 400-byte substring deduplication, and those flagged at 200."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), flag_bytes=FLAG_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_flagged",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines dropped from each document by line deduplication, with a digest of the remaining text.

    A long line that appears in at least five documents is kept in only one of them.
    """
    return remove_common_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "CAST(size(dropped) AS BIGINT) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise divergences between same-language sources and each source's ten most overrepresented terms."""
    audit = audit_sources(read_table(spark, data_dir, "documents"))
    pairs = audit.pairs.selectExpr(
        "lang", "source", "'pair' AS part", "peer AS item", "value", "rank"
    )
    return pairs.union(
        audit.terms.selectExpr("lang", "source", "'term'", "term", "value", "rank")
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its members and the text saved by processing it once."""
    return describe_trie(build_trie(read_table(spark, data_dir, "conversations")))


def describe_trie(trie: ConversationTrie) -> DataFrame:
    """Return each trie node with a digest of the conversations that end there. Each code point counts as a token."""
    return (
        with_end_digests(trie)
        .drop("node")
        .withColumnRenamed("saved_chars", "saved_tokens")
    )


def _holdout_condition(num_folds: int, holdout_fold: int) -> str:
    return f"(crc32(CAST(doc_id AS STRING)) % {num_folds} = {holdout_fold})"


JOBS = (
    target_likeness,
    document_languages,
    packed_sequences,
    quality_scores,
    archived_pages,
    rule_verdicts,
    benchmark_overlap,
    near_duplicate_groups,
    personal_data,
    repeated_passages,
    common_lines,
    source_divergences,
    shared_prefixes,
)
