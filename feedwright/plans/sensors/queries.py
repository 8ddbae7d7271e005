"""Sensor jobs that read from a directory of landing tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.sensors import cleaning
from feedwright.sources.tables import read_landing

# Roughly 1 GB of readings, the most a single Python worker should hold in memory.
HOT_SENSOR_THRESHOLD = 20_000_000


def converted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings in both Celsius and Fahrenheit."""
    return cleaning.convert_units(read_landing(spark, data_dir, "sensor_readings"))


def marked_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its sensor's median and median absolute deviation, and a spike flag."""
    return cleaning.mark_spikes(
        read_landing(spark, data_dir, "sensor_readings"), HOT_SENSOR_THRESHOLD
    )
