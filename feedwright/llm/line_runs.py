"""LSM-tree storage of line hashes across batches, using levelled sorted runs (O'Neil et al., Acta Informatica 1996).

A run is a Parquet table bucketed and sorted by hash. All runs share the same bucketing, so a new batch is
shuffled once and then merge-joined with each run without shuffling the runs.
Level 0 has one run per recent batch. Each deeper level has at most one run, covering up to ``fanout`` times
as many batches as the previous level, so a batch is joined with a logarithmic number of runs.

Each entry stores a line's ``hash``, its document frequency (``documents``) and the id of the document that
retains the line (``keeper``). Only the first batch containing a line sets its ``keeper``.
"""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedwright.functions.sql import literal, named_columns
from feedwright.workspace import Workspace, list_matching_paths

FANOUT = 3
_ENTRY_SCHEMA = "hash BINARY, documents BIGINT, keeper BIGINT"


@dataclass(frozen=True)
class CommonLineRule:
    """Minimum normalized length (in code points) and document frequency for a line to count as common."""

    min_chars: int = 40
    min_documents: int = 5


@dataclass(frozen=True)
class Run:
    """A sorted run covering batches ``first`` to ``last``. All of its metadata is encoded in its directory name."""

    first: int
    last: int
    buckets: int
    rule: CommonLineRule
    token: str

    @property
    def name(self) -> str:
        numeric_parts = (
            self.first,
            self.last,
            self.buckets,
            self.rule.min_chars,
            self.rule.min_documents,
        )
        return "_".join(["run", *map(str, numeric_parts), self.token])

    @classmethod
    def from_name(cls, name: str) -> "Run":
        _, *numeric_parts, token = name.split("_")
        first, last, buckets, *rule_args = map(int, numeric_parts)
        return cls(first, last, buckets, CommonLineRule(*rule_args), token)


class LineRunStore:
    """A store of runs under ``folder``. It supports one writer at a time and can be reopened by a later session.

    Runs are immutable and become visible only once fully written, so a job can be rerun after failing at any
    point. Compaction does not delete superseded runs; any run not in ``live_runs`` is safe to remove.
    The first batch fixes the bucket count at the session's ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: CommonLineRule = CommonLineRule(),
        fanout: int = FANOUT,
    ):
        if fanout < 2:
            raise ValueError(
                "A level must hold at least twice as much as the one above"
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rule = rule
        self.fanout = fanout
        self._catalog = Workspace(spark)

    def add(self, batch_id: int, line_hashes: DataFrame) -> None:
        """Add a batch with one (``hash``, ``doc_id``) row per distinct line of each document.

        Batch ids are consecutive, starting at 0. A batch that was already added is ignored.
        """
        runs = self.live_runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {batch_id} cannot be added to {self.folder} before batch {next_batch_id}"
            )
        if batch_id == next_batch_id:
            num_buckets = (
                runs[0].buckets
                if runs
                else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            runs.append(
                self._write(
                    self._news(line_hashes, runs), batch_id, batch_id, num_buckets
                )
            )
        self._compact(runs)

    def common_lines(self) -> DataFrame:
        """Return the ``hash`` and ``keeper`` of each common line, based on all batches added so far."""
        common = self._merged(self.live_runs()).filter(
            f"documents >= {self.rule.min_documents}"
        )
        return common.select("hash", "keeper")

    def live_runs(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        markers = list_matching_paths(self.spark, self.folder, "run_*/_SUCCESS")
        live: list[Run] = []
        committed = (Run.from_name(marker.partition("/")[0]) for marker in markers)
        for run in sorted(committed, key=lambda run: (run.first, -run.last, run.token)):
            if run.rule != self.rule:
                raise ValueError(
                    f"{self.folder} was filled under {run.rule}, not {self.rule}"
                )
            if not live or run.first > live[-1].last:
                live.append(run)
        return live

    def _news(self, line_hashes: DataFrame, runs: list[Run]) -> DataFrame:
        """Compute a batch's delta against the existing runs.

        Each line produces two rows: a ``keeper`` candidate (``is_bid``) and a document count. The candidate is
        dropped if any run contains the line. The count is also dropped if a stored entry already meets
        ``min_documents``, so known boilerplate uses no further storage.
        """
        line_stats = line_hashes.groupBy("hash").agg(
            *named_columns(n="count(*)", largest="max(doc_id)")
        )
        candidate_expr = (
            "named_struct('is_bid', TRUE, 'documents', 0L, 'keeper', largest)"
        )
        count_expr = "named_struct('is_bid', FALSE, 'documents', n, 'keeper', NULL)"
        delta = line_stats.selectExpr(
            "hash", f"inline(array({candidate_expr}, {count_expr}))"
        ).alias("batch")
        join_condition = expr(
            f"batch.hash = run.hash AND (batch.is_bid OR run.documents >= {self.rule.min_documents})"
        )
        for run in runs:
            delta = delta.join(
                self._read(run).hint("merge").alias("run"), join_condition, "left_anti"
            )
        return delta.groupBy("hash").agg(
            *named_columns(documents="sum(documents)", keeper="max(keeper)")
        )

    def _compact(self, runs: list[Run]) -> None:
        """Compact level 0 into level 1 when it is full, cascading to deeper levels as they fill."""
        num_batches, level_span = runs[-1].last + 1, 1
        while num_batches % (level_span * self.fanout) == 0:
            level_span *= self.fanout
        runs_to_merge = [
            run
            for run in runs
            if run.last >= num_batches - num_batches % (level_span * self.fanout)
        ]
        if level_span > 1 and len(runs_to_merge) > 1:
            self._write(
                self._merged(runs_to_merge),
                runs_to_merge[0].first,
                num_batches - 1,
                runs[0].buckets,
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Merge runs into one entry per hash. Small, recent runs are joined first to avoid shuffling the oldest."""
        if not runs:
            return self.spark.createDataFrame([], _ENTRY_SCHEMA)
        # Avoid union + sum: Spark 4.1 plans it without a shuffle, then ignores bucketing when scanning the runs.
        return reduce(_merge_entries, map(self._read, reversed(runs)))

    def _write(
        self,
        entries: DataFrame,
        first_batch_id: int,
        last_batch_id: int,
        num_buckets: int,
    ) -> Run:
        run = Run(
            first_batch_id, last_batch_id, num_buckets, self.rule, uuid.uuid4().hex
        )
        entries.write.insertInto(self._table(run))
        if not list_matching_paths(self.spark, self.folder, f"{run.name}/_SUCCESS"):
            raise RuntimeError(
                "A run is known by its _SUCCESS marker, which this cluster is set not to write"
            )
        return run

    def _read(self, run: Run) -> DataFrame:
        return self.spark.table(self._table(run))

    def _table(self, run: Run) -> str:
        """Register the run as an external table, since Spark only reads bucketing metadata from the catalog."""
        table = self._catalog.table(run.name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (hash) SORTED BY (hash)"
            f" INTO {run.buckets} BUCKETS LOCATION {literal(f'{self.folder}/{run.name}')}"
        )
        return table


def _merge_entries(newer: DataFrame, older: DataFrame) -> DataFrame:
    return (
        newer.alias("newer")
        .join(older.hint("merge").alias("older"), "hash", "full")
        .selectExpr(
            "hash",
            "coalesce(older.documents, 0) + coalesce(newer.documents, 0) AS documents",
            "coalesce(older.keeper, newer.keeper) AS keeper",
        )
    )
