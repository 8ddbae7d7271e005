"""Tests that file listing does not launch one task per file. All claim files are synthetic."""

import pytest

from feedwright.sources.streams import stream_lines
from feedwright.sources.text import read_numbered_lines
from feedwright.streaming.claims import ClaimStream
from feedwright.streaming.runner import Progress
from tests.support import collect_sorted_rows

SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture(autouse=True)
def unset_listing_tasks(spark):
    spark.conf.unset(SETTING)
    yield
    spark.conf.unset(SETTING)


@pytest.fixture
def files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    paths = [
        tmp_path / "inbox" / f"{i:04}"
        for i in range(40 + 8 * spark.sparkContext.defaultParallelism)
    ]
    for path in paths:
        path.write_text("A1|1|||5|2024-01-01\nbad\n")
    return paths


def max_stage_tasks(spark, job_group: str) -> int:
    """Return the highest task count of any stage in the job group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def test_streaming_load_avoids_one_task_per_file(spark, table, tmp_path, files):
    stream = ClaimStream.from_folder(
        spark, str(tmp_path / "inbox"), table, Progress(str(tmp_path / "progress"))
    )
    stream_run = stream.start()
    stream_run.wait()
    assert collect_sorted_rows(stream.rows_per_file()) == [
        (path.name, 1, 1) for path in files
    ]
    assert (
        max(max_stage_tasks(spark, query.runId) for query in stream_run.queries)
        < len(files) / 2
    )


def test_reading_file_list_avoids_one_task_per_file(spark, table, files):
    spark.sparkContext.setJobGroup(table, "counted")
    try:
        assert read_numbered_lines(spark, list(map(str, files))).count() == 2 * len(
            files
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_stage_tasks(spark, table) < len(files) / 2


def test_explicit_listing_parallelism_is_not_overridden(spark, tmp_path):
    spark.conf.set(SETTING, 5000)
    stream_lines(spark, str(tmp_path))
    assert spark.conf.get(SETTING) == "5000"
