import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedwright.schemas import as_struct
from feedwright.session import build_session
from feedwright.workspace import Workspace
from tests import awkward
from tests.support import Stopped, arrow_table, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which finish faster with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per failed task, to mimic a cluster.
    session = build_session("feedwright tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def table(workspace):
    return workspace.table("target")


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a job interruption by failing every SQL statement that contains all the given substrings."""

    def inject_failure(*substrings: str):
        original_sql = SparkSession.sql

        def patched_sql(session, statement, *args, **kwargs):
            if all(substring in statement for substring in substrings):
                raise Stopped
            return original_sql(session, statement, *args, **kwargs)

        monkeypatch.setattr(SparkSession, "sql", patched_sql)
        return monkeypatch.undo

    return inject_failure


@pytest.fixture
def small_splits(spark):
    """Force small files to be read in multiple splits, as large files are."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Make every lookup table appear too large to broadcast, as it may be at full scale."""
    monkeypatch.setattr("feedwright.operators.joins.size_in_bytes", lambda _: 2**62)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and rows; single-column rows are given as bare values."""

    def build_df(schema: str, rows):
        struct = as_struct(schema)
        rows = [(row,) for row in rows] if len(struct) == 1 else rows
        return spark.createDataFrame(arrow_table(to_arrow_schema(struct), rows), struct)

    return build_df


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Return landing table directories for a generated sample, handwritten edge cases and empty tables."""
    dataset_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    awkward.write_tables(dataset_dirs["awkward"], awkward.TABLES)
    awkward.write_tables(dataset_dirs["empty"], dict.fromkeys(awkward.TABLES, []))
    return {
        "sample": data_dir("sf0.001"),
        **{name: str(path) for name, path in dataset_dirs.items()},
    }
