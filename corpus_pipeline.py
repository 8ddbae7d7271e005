"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the previous stage's output. Results are written to shared storage and read back,
so losing an executor only reruns tasks of the current stage. A stage's intermediate data, such as an
index, is deleted as soon as its result is written.

Every stage processes full texts of any length and returns an empty result for empty input. All stages
but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedwright.llm.corpus import read_table
from feedwright.llm.decontamination import drop_contaminated
from feedwright.llm.near_duplicates import drop_near_duplicates
from feedwright.llm.packing import pack_documents
from feedwright.llm.pii import redact_pii, train_pii_model
from feedwright.llm.quality_rules import filter_by_quality
from feedwright.llm.queries import get_default_tokenizer
from feedwright.workspace import Workspace, temporary_workspaces


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, linked by 80 percent five-word shingle similarity.

    Duplicate rows are reduced to one. Texts with no words, including nulls, never match and are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null texts have no words and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    redacted = redact_pii(docs, train_pii_model(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per segment. A null text yields only the EOS token.

    Each segment has its token ``ids`` as little-endian 32-bit integers, and their checksum ``ids_crc32``.
    """
    return pack_documents(docs, get_default_tokenizer()).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for name, stage in STAGES:
        with temporary_workspaces():
            docs = workspace.store(name, stage(spark, docs, sf_dir))
    return docs
