"""Limit the parallelism of file listing."""

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_tasks(spark: SparkSession) -> None:
    """Size the session's file listing parallelism to the cluster, unless it is already configured.

    By default, Spark starts one task per path, up to 10,000, and each task result sent to the driver is many times
    larger than the file's metadata. Streams list files for every micro-batch, so the setting must stay in place.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(
            LISTING_TASKS_SETTING,
            max(spark.sparkContext.defaultParallelism, shuffle_partitions),
        )
