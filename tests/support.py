"""Test helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
import os
import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from feedwright.sources.tables import LANDING_SCHEMAS


class Stopped(Exception):
    """Raised to simulate a killed job."""


def data_dir(scale_factor: str) -> str:
    """Return the landing table directory for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(sql: str, landing_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``landing_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in LANDING_SCHEMAS:
            path = Path(landing_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def arrow_table(schema: pa.Schema, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def run_concurrently(cases: list, check: Callable) -> dict[object, Future]:
    """Run ``check`` on every case in a thread pool, since a single small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(check, *case) for case in cases}


def selected_cases(request, *param_names: str) -> list[tuple]:
    """Return the values of ``param_names`` for the tests pytest selected in the requesting module."""
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    return [
        tuple(spec.params[name] for name in param_names)
        for spec in callspecs
        if spec and set(param_names) <= set(spec.params)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples in a deterministic order, replacing NaN with the string ``"NaN"``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def in_order(rows: list[tuple]) -> list[tuple]:
    """Normalize and sort expected rows to match the output of ``collect_sorted_rows``."""
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def assert_same_rows(
    df: DataFrame, expected: pa.Table, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that column names, types and rows match, allowing for rounding error in floating-point sums."""
    actual = df.toArrow().drop_columns(list(ignored_columns))
    assert actual.column_names == expected.column_names
    assert [_normalize_type(f.type) for f in actual.schema] == [
        _normalize_type(f.type) for f in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_is_close, a, b))
    ]
    assert len(actual_rows) == len(expected_rows) and not mismatches, (
        len(actual_rows),
        len(expected_rows),
        mismatches[:3],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its file scan read. The plan must not contain a shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def files_by_partition(spark: SparkSession, table: str) -> dict[str, set[str]]:
    """Return a table's input files, grouped by the partition value in their directory name."""
    files = defaultdict(set)
    for file in spark.table(table).inputFiles():
        files[file.rsplit("/", 2)[1].partition("=")[2]].add(file)
    return dict(files)


def count_spark_jobs(spark: SparkSession, action: Callable) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing retries by failing each task's first attempt after it emits a batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This task's executor is lost")

    return df.mapInArrow(inject_failure, df.schema)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return in_order(list(zip(*(column.to_pylist() for column in table.columns))))


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return type(value)(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type)
