"""Incrementally sync the claims tables with a folder that receives new, resent and corrected files.

A file stream loads each path once and must be its tables' only writer. This loader tracks state in a separate
table, so it also detects modified files, and its tables can be replayed, refreshed and compacted.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import is_in, named_columns
from feedwright.plans.claims import feed, load, providers
from feedwright.sinks.edits import delete_matching
from feedwright.sinks.tables import (
    error_table_name,
    read_with_errors,
    register_written_partitions,
    suffixed_table_name,
)
from feedwright.sources.deliveries import Batch, DeliveryLog, Status
from feedwright.workspace import materialize, temporary_workspaces

FILES_PER_BATCH = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncSummary:
    """Counts for one sync: files loaded or skipped as duplicates, deliveries they replaced, and rows written."""

    loaded_files: int = 0
    copies: int = 0
    replaced_files: int = 0
    valid_records: int = 0
    error_records: int = 0


@dataclass(frozen=True)
class ClaimInbox:
    """Manages a claims ``table``, its error table ``<table>_errors`` and its delivery log ``<table>_files``.

    Rows come from a replayable, header-based load and are enriched with each provider's current record. Each file
    operation is logged before any rows change, so any method can be interrupted safely: the next ``sync``
    runs recovery first.
    """

    spark: SparkSession
    table: str
    provider_table: str | None = None

    @property
    def files(self) -> DeliveryLog:
        return DeliveryLog(self.spark, suffixed_table_name(self.table, "files"))

    def sync(self, folder: str, files_per_batch: int = FILES_PER_BATCH) -> SyncSummary:
        """Load only the new and modified files under ``folder``, reading and parsing each once.

        A modified file replaces the rows from its previous delivery. A duplicate of a loaded file at another path
        is skipped. Rows from files removed from the folder are retained. An interruption loses at most one batch of work.
        """
        totals = Counter()
        with temporary_workspaces():
            self._settle()
            dedup_policy = providers.Repeats.CURRENT
            lookup = (
                providers.lookup_rows(self.spark, self.provider_table, dedup_policy)
                if self.provider_table
                else None
            )
            for batch in self.files.due(folder, files_per_batch):
                with temporary_workspaces():
                    totals.update(self._load(batch, folder, lookup))
        summary = SyncSummary(**totals)
        log.info("Brought %s in step with %s: %s", self.table, folder, summary)
        return summary

    def withdraw(self, file_names: Sequence[str]) -> None:
        """Delete the given files' rows and exclude the files until they are restored or redelivered."""
        with temporary_workspaces():
            self.files.record(self._named(file_names), Status.WITHDRAWING)
            self._settle()

    def restore(self, file_names: Sequence[str]) -> None:
        """Requeue the given files for the next ``sync`` if they were withdrawn or skipped as duplicates."""
        with temporary_workspaces():
            self._settle()
            self.files.record(
                self._named(file_names).filter(f"status != '{Status.LOADED}'"),
                Status.DUE,
            )

    def report(self) -> DataFrame:
        """Return each file's log entry with its actual ``valid_rows`` and ``error_rows`` counts from the two tables."""
        if self.spark.catalog.tableExists(self.table):
            rows = read_with_errors(self.spark, self.table)
        else:
            rows = self.spark.createDataFrame([], "file_path STRING, target STRING")
        counts = {
            "valid_rows": "count_if(target = 'valid')",
            "error_rows": "count_if(target = 'errors')",
        }
        joined = self.files.entries().join(
            rows.groupBy("file_path").agg(*named_columns(**counts)), "file_path", "left"
        )
        return joined.fillna(0, list(counts)).drop("bytes", "modified", "fingerprint")

    def _load(
        self, batch: Batch, folder: str, lookup: DataFrame | None
    ) -> dict[str, int]:
        lines = batch.read()
        entries = materialize(self.files.judge(batch, lines))
        file_statuses = entries.select("file_path", "status", "previous").collect()
        duplicate_paths = [
            row.file_path for row in file_statuses if row.status == Status.COPY
        ]
        replaced_count = sum(row.previous == Status.LOADED for row in file_statuses)

        self.files.record(entries, Status.LOADING)
        if replaced_count:
            self._remove_rows(entries.filter(f"previous = '{Status.LOADED}'"))
        result = load.load_numbered_lines(
            lines.filter(f"NOT {is_in('file_path', duplicate_paths)}"),
            folder,
            self.table,
            lookup,
        )
        self.files.record(entries)
        return {
            "loaded_files": len(file_statuses) - len(duplicate_paths),
            "copies": len(duplicate_paths),
            "replaced_files": replaced_count,
            "valid_records": result.valid_records,
            "error_records": result.error_records,
        }

    def _settle(self) -> None:
        """Roll back interrupted loads and complete pending withdrawals."""
        in_progress = self.files.entries(Status.LOADING, Status.WITHDRAWING)
        if in_progress.isEmpty():
            return
        in_progress = materialize(in_progress)
        if self.spark.catalog.tableExists(self.table):
            register_written_partitions(self.spark, self.table, feed.SERVICE_DAY_COLUMN)
        self._remove_rows(in_progress)
        next_status = f"IF(status = '{Status.LOADING}', '{Status.DUE}', '{Status.WITHDRAWN}') AS status"
        self.files.record(in_progress.selectExpr("* EXCEPT (status)", next_status))

    def _remove_rows(self, entries: DataFrame) -> None:
        # Delete error rows first so a replay after an interruption cannot reload these files' lines as claims.
        for table in filter(
            self.spark.catalog.tableExists, (error_table_name(self.table), self.table)
        ):
            delete_matching(entries.select("file_path"), table)

    def _named(self, file_names: Sequence[str]) -> DataFrame:
        entries = materialize(
            self.files.entries().filter(is_in("file_name", file_names))
        )
        if unknown := set(file_names) - {
            row.file_name for row in entries.select("file_name").distinct().collect()
        }:
            raise ValueError(f"{sorted(unknown)} were never delivered to {self.table}")
        return entries
