"""Streaming sources. Each has an explicit schema, because a stream cannot be sampled in advance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedwright.schemas import Schema
from feedwright.sources.listing import limit_listing_tasks
from feedwright.sources.text import with_file_names


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files as they land under ``path``, returning ``file_name`` and ``line`` columns.

    Names that begin with ``_`` or ``.`` are skipped, so write a file under such a name and then rename it.
    """
    return with_file_names(_file_reader(spark, files_per_batch).text(path))


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they land under ``path``."""
    return _file_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic with the ``topic_messages`` schema. Requires Spark's Kafka connector."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        **(options or {}),
    }
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    return as_topic_messages(reader.options(**kafka_options).load())


def as_topic_messages(kafka_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source and convert timestamps to ``TIMESTAMP_NTZ`` in UTC."""
    return kafka_df.selectExpr(
        "CAST(partition AS BIGINT) AS partition_no",
        "offset AS msg_offset",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(timestamp) * INTERVAL 1 MICROSECOND AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    limit_listing_tasks(spark)
    # By default Spark silently skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
