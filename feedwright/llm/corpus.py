"""Helpers for reading a corpus and joining results back to its rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from feedwright.operators.joins import MAX_BROADCAST_BYTES, size_in_bytes

DIGEST_BYTES = 16
TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

# The row key is a content hash, so it is stable across task retries and does not require a unique id.
ROW_KEY_EXPR = (
    "unhex(md5(concat(coalesce(CAST(doc_id AS STRING), ''), ':', coalesce(text, ''))))"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id`` as a bigint, a non-null ``text`` with invalid UTF-8 replaced, and any ``extra_exprs``."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def digest(expr: str) -> str:
    """Return SQL for the first 128 bits of the SHA-256 of a string or binary expression."""
    return f"unhex(left(sha2({expr}, 256), {2 * DIGEST_BYTES}))"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized ``df`` is small enough, and a sort-merge join otherwise.

    Without a hint, Spark would estimate from the file size, which can be a hundredth of the in-memory size.
    """
    return (
        broadcast(df) if size_in_bytes(df) <= MAX_BROADCAST_BYTES else df.hint("merge")
    )


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose row key is in the ``key`` column of the materialized ``keys``."""
    return _filter_by_key(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose row key is not in ``keys``, the complement of ``semi_join_keys``."""
    return _filter_by_key(docs, keys, "left_anti")


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys.select("key")).alias("listed")
    return docs.join(join_keys, F.expr(ROW_KEY_EXPR) == col("listed.key"), how)
