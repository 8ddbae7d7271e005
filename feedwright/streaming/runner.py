"""Helpers for starting and awaiting streaming queries that write to catalog tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwright.sinks.revisions import replace_rows, upsert
from feedwright.sinks.tables import create_empty_table
from feedwright.workspace import cached


@dataclass(frozen=True)
class Progress:
    """A stream's checkpoint location on shared storage and its trigger interval.

    Without an ``interval``, such as ``"1 minute"``, the stream processes all available data and stops.
    """

    folder: str
    interval: str | None = None

    def of(self, query_name: str) -> "Progress":
        """Return a copy with a separate checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, folder=f"{self.folder}/{query_name}")

    def writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.folder).trigger(
            **trigger
        )


@dataclass(frozen=True)
class Running:
    """A handle to a started job's streaming queries and their output tables."""

    spark: SparkSession
    queries: tuple[StreamingQuery, ...]
    tables: tuple[str, ...]

    def alongside(self, start_queries: Callable[[], "Running"]) -> "Running":
        """Start more queries as part of this job. If that fails, stop the existing queries and re-raise."""
        try:
            other = start_queries()
        except Exception:
            self.stop()
            raise
        return Running(
            self.spark, self.queries + other.queries, self.tables + other.tables
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the queries and refresh their tables, so the session that started them sees the new data."""
        for query in self.queries:
            query.stop()
        for table in self.tables:
            self.spark.catalog.refreshTable(table)


def append_stream(
    df: DataFrame,
    table: str,
    progress: Progress,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> Running:
    """Append a stream to a table with exactly-once semantics. It must be the table's only writer.

    Spark's sink logs the files of each batch, so readers never see files from an uncommitted batch,
    and a committed batch that is replayed after a restart is skipped.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    query = progress.writer(df).toTable(
        table, table_format, "append", list(partition_by)
    )
    return Running(df.sparkSession, (query,), (table,))


def upsert_stream(
    df: DataFrame,
    table: str,
    progress: Progress,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> Running:
    """Upsert each batch of changes, or of an aggregate's updated groups, into an existing table.

    A replayed batch contains the same rows, so the write is idempotent. See ``revisions.upsert``.
    """

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            upsert(batch_df, table, keys, order_by)

    return for_each_batch(df, write_batch, [table], progress, "update")


def publish_totals(totals_df: DataFrame, table: str, progress: Progress) -> Running:
    """Overwrite ``table`` with the full result of a low-cardinality streaming aggregate after every batch.

    The totals are held in Spark's state store, which rolls back before a batch is replayed.
    """
    create_empty_table(totals_df, table)
    return for_each_batch(
        totals_df,
        lambda batch_df: replace_rows(batch_df, table),
        [table],
        progress,
        "complete",
    )


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    tables: Sequence[str],
    progress: Progress,
    output_mode: str = "append",
) -> Running:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent."""
    writer = progress.writer(df).outputMode(output_mode)
    query = writer.foreachBatch(lambda batch_df, _: write_batch(batch_df)).start()
    return Running(df.sparkSession, (query,), tuple(tables))
