"""A persistent log of the files delivered to a folder and their load status.

The log is an append-only catalog table; a file's current entry is its row with the highest ``step``.
Files are keyed by path. A change in size or modification time counts as a new delivery.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedwright.functions.sql import is_in, literal, named_columns
from feedwright.operators.ordering import get_latest_per_key
from feedwright.sinks.tables import append
from feedwright.sources.text import FILE_NAME, read_numbered_lines
from feedwright.workspace import materialize, escape_glob

_LOG_ENTRY_SCHEMA = (
    "file_path STRING, file_name STRING, bytes BIGINT, modified BIGINT, deliveries INT,"
    " line_count BIGINT, fingerprint STRING, copy_of STRING, status STRING, step BIGINT"
)


class Status(StrEnum):
    """A file's load status. During ``LOADING`` or ``WITHDRAWING``, any subset of its rows may be stored."""

    DUE = auto()
    LOADING = auto()
    LOADED = auto()
    COPY = auto()
    WITHDRAWING = auto()
    WITHDRAWN = auto()


@dataclass(frozen=True)
class Batch:
    """The ``files`` to load together, each with its ``previous`` status. ``pending`` covers this and later batches."""

    files: DataFrame
    pending: DataFrame

    def read(self) -> DataFrame:
        """Read only the files in this batch, with line numbers."""
        paths = [escape_glob(row.path) for row in self.files.select("path").collect()]
        return read_numbered_lines(self.files.sparkSession, paths)


@dataclass(frozen=True)
class DeliveryLog:
    """A delivery log backed by ``table``, which is created on first use. Supports one writer at a time."""

    spark: SparkSession
    table: str

    def entries(self, *statuses: Status) -> DataFrame:
        """Return the latest entry for each file, optionally filtered by ``statuses``."""
        latest_df = get_latest_per_key(self._rows(), ["file_path"], ["step"]).drop(
            "step"
        )
        return latest_df.filter(is_in("status", statuses)) if statuses else latest_df

    def record(self, entries: DataFrame, status: Status | None = None) -> None:
        """Append ``entries`` to the log, overriding their status if one is given. Missing columns are set to null."""
        log_df = self._rows()
        next_step = log_df.selectExpr("coalesce(max(step), 0) + 1").first()[0]
        overrides = {
            "step": lit(next_step),
            "status": lit(status.value) if status else col("status"),
        }
        aligned_df = log_df.limit(0).unionByName(
            entries.withColumns(overrides), allowMissingColumns=True
        )
        append(aligned_df.select(*log_df.columns), self.table, sparse=True)

    def due(self, folder: str, files_per_batch: int) -> Iterator[Batch]:
        """Yield batches of the new, changed or ``DUE`` files under ``folder``, ordered by name.

        Only the file listing is read. Empty and hidden files are ignored.
        """
        listing_df = self.spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ).filter("length > 0")
        files_df = listing_df.select(
            "path",
            "_metadata.file_path",
            *named_columns(
                file_name=FILE_NAME,
                bytes="length",
                modified="unix_micros(modificationTime)",
            ),
        )
        logged_df = self.entries().selectExpr(
            "file_path", "struct(bytes, modified, deliveries, status) AS known"
        )
        is_unchanged = "(bytes <=> known.bytes AND modified <=> known.modified)"
        pending_df = files_df.join(logged_df, "file_path", "left").filter(
            f"NOT {is_unchanged} OR known.status = '{Status.DUE}'"
        )
        deliveries_expr = (
            f"coalesce(known.deliveries, 0) + INT(NOT {is_unchanged}) AS deliveries"
        )
        snapshot_df = remaining_df = materialize(
            pending_df.selectExpr(
                *files_df.columns, deliveries_expr, "known.status AS previous"
            )
        )
        while (
            batch_keys := remaining_df.select("file_name", "file_path")
            .orderBy("file_name", "file_path")
            .take(files_per_batch)
        ):
            in_batch = f"array(file_name, file_path) <= array({', '.join(map(literal, batch_keys[-1]))})"
            yield Batch(remaining_df.filter(in_batch), remaining_df)
            remaining_df = snapshot_df.filter(f"NOT {in_batch}")

    def judge(self, batch: Batch, lines: DataFrame) -> DataFrame:
        """Build a batch's log entries: ``LOADED``, or ``COPY`` with the original's file name for a duplicate.

        Files are duplicates if they have the same lines in the same order, compared by a 128-bit fingerprint. An
        already loaded file is the original unless it is about to be replaced; otherwise the first file by name is.
        Each task partially aggregates its line hashes, so no file has to be collected or sorted.
        """
        hash_exprs = ", ".join(
            f"bit_xor(xxhash64({salt}, line_no, line))" for salt in range(2)
        )
        fingerprints_df = lines.groupBy("file_path").agg(
            *named_columns(
                line_count="count(*)", fingerprint=f"concat_ws(':', {hash_exprs})"
            )
        )
        incoming_df = materialize(
            batch.files.join(fingerprints_df, "file_path", "left").fillna(
                {"line_count": 0}
            )
        )
        retained_df = self.entries(Status.LOADED).join(
            batch.pending, "file_path", "anti"
        )
        loaded_df = retained_df.selectExpr(
            "fingerprint", "FALSE AS is_new", "file_name", "file_path"
        )
        candidates_df = loaded_df.union(
            incoming_df.selectExpr("fingerprint", "TRUE", "file_name", "file_path")
        )
        originals_df = candidates_df.groupBy("fingerprint").agg(
            *named_columns(original="min(struct(is_new, file_name, file_path))")
        )
        is_duplicate = "original.file_path != file_path"
        return incoming_df.join(originals_df, "fingerprint", "left").selectExpr(
            *incoming_df.columns,
            f"IF({is_duplicate}, original.file_name, NULL) AS copy_of",
            f"IF({is_duplicate}, '{Status.COPY}', '{Status.LOADED}') AS status",
        )

    def _rows(self) -> DataFrame:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({_LOG_ENTRY_SCHEMA}) USING parquet"
        )
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)
