"""Shared storage for intermediate results, so that they survive executor loss.

Everything is stored under the directory configured in ``spark.checkpoint.dir``. Results are read
lazily, so only the caller knows when they can be deleted; it scopes their lifetime with
``temporary_workspaces``. Anything created outside such a block is left to the directory's retention policy.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import literal

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_removals: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedwright-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the relative paths of files and directories under ``base_dir`` matching a glob such as ``*/_SUCCESS``."""
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{escape_glob(base_dir)}/{pattern}"
    )
    statuses = (
        glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob_path)
        or []
    )
    return [
        "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
        for status in statuses
    ]


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a small result once and truncate its lineage, for a plan that reads it several times."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but for large results: Parquet is compact, supports pruning and has a known size."""
    return Workspace(df.sparkSession).store("rows", df)


@contextmanager
def temporary_workspaces() -> Iterator[None]:
    """Remove the workspaces that this thread creates inside the block on exit, even after an error.

    ``materialize`` also creates a workspace, so write the block's result elsewhere before exiting.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_removals.reset, _removals.set(cleanup_stack))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions within the context. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


class Workspace:
    """A scratch directory, and a database within it, for a single job run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"feedwright_{uuid.uuid4().hex}"
        self.root = f"{shared_folder(spark)}/{self.name}"
        self._made = ExitStack()
        self._made.callback(self._delete_folder, self.root)
        if (cleanup_stack := _removals.get()) is not None:
            cleanup_stack.callback(self.remove)

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet under ``name``, and read it back."""
        df.write.parquet(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace's database."""
        return f"{self._database}.{name}"

    def register(self, name: str, df: DataFrame) -> str:
        """Register ``df`` as a temporary view, without copying it, and return the view name."""
        view = f"{self.name}_{name}"
        df.createTempView(view)
        self._made.callback(self.spark.catalog.dropTempView, view)
        return view

    def remove(self) -> None:
        """Drop the views, database and directory created by this workspace."""
        self._made.close()

    def _delete_folder(self, root: str) -> None:
        root_path = self.spark._jvm.org.apache.hadoop.fs.Path(root)
        root_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            root_path, True
        )

    @cached_property
    def _database(self) -> str:
        self.spark.sql(
            f"CREATE DATABASE {self.name} LOCATION {literal(self.path('tables'))}"
        )
        self._made.callback(
            self.spark.sql, f"DROP DATABASE IF EXISTS {self.name} CASCADE"
        )
        return self.name
