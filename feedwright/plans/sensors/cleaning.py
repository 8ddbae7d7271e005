"""Unit conversion per batch of readings, and spike detection per sensor."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.functions.numbers import finite_or_null, is_finite
from feedwright.functions.sql import named_columns
from feedwright.operators import custom
from feedwright.operators.joins import lookup_join
from feedwright.operators.ordering import lower_median
from feedwright.workspace import checkpoint, materialize

ABSOLUTE_ZERO = -273.15
SPIKE_MAD_THRESHOLD = 8

_READING_COLUMNS = ("sensor_id", "read_at", "temperature")
_CONVERTED_SCHEMA = (
    "sensor_id STRING, read_at TIMESTAMP_NTZ, celsius DOUBLE, fahrenheit DOUBLE"
)
_SPIKE_SCHEMA = (
    "sensor_id STRING, read_at TIMESTAMP_NTZ, temperature DOUBLE,"
    " level DOUBLE, spread DOUBLE, is_spike BOOLEAN"
)


def convert_units(readings: DataFrame) -> DataFrame:
    """Return finite readings at or above absolute zero, in both Celsius and Fahrenheit."""
    return custom.map_batches(
        readings.select(*_READING_COLUMNS), _convert_batch, _CONVERTED_SCHEMA
    )


def mark_spikes(readings: DataFrame, spread_above: int | None = None) -> DataFrame:
    """Flag readings more than eight median absolute deviations (MAD) from their sensor's median.

    ``level`` is the lower median of a sensor's finite temperatures, and ``spread`` is the lower median of their
    absolute deviations. Each sensor is processed by a grouped map function in a single task. To handle skew, set
    ``spread_above``: sensors with more readings than that use an equivalent distributed Spark implementation.
    """
    fallback = (
        None
        if spread_above is None
        else custom.LargeGroupFallback(spread_above, _mark_spikes_distributed)
    )
    return custom.map_groups(
        readings.select(*_READING_COLUMNS),
        "sensor_id",
        _mark_sensor_spikes,
        _SPIKE_SCHEMA,
        large_groups=fallback,
    )


def _convert_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    temperature = batch["temperature"]
    valid = batch.filter(
        pc.and_(pc.is_finite(temperature), pc.greater_equal(temperature, ABSOLUTE_ZERO))
    )
    fahrenheit = pc.add(pc.multiply(valid["temperature"], 1.8), 32.0)
    return valid.rename_columns(["sensor_id", "read_at", "celsius"]).append_column(
        "fahrenheit", fahrenheit
    )


def _mark_sensor_spikes(readings: pa.Table) -> pa.Table:
    temperatures = readings["temperature"].to_numpy()
    finite_mask = np.isfinite(temperatures)
    median = mad = None
    is_spike = np.zeros(len(readings), dtype=bool)
    if finite_mask.any():
        median_index = (finite_mask.sum() - 1) // 2
        median = np.partition(temperatures[finite_mask], median_index)[median_index]
        with np.errstate(over="ignore"):
            deviations = np.abs(temperatures - median)
            mad = np.partition(deviations[finite_mask], median_index)[median_index]
            is_spike = deviations > SPIKE_MAD_THRESHOLD * mad
    return (
        readings.append_column(
            "level", pa.repeat(pa.scalar(median, pa.float64()), len(readings))
        )
        .append_column("spread", pa.repeat(pa.scalar(mad, pa.float64()), len(readings)))
        .append_column("is_spike", pa.array(is_spike, mask=~finite_mask))
    )


def _mark_spikes_distributed(readings: DataFrame) -> DataFrame:
    counts = materialize(
        readings.filter(is_finite("temperature"))
        .groupBy("sensor_id", "temperature")
        .agg(*named_columns(readings="count(*)"))
    )
    medians = checkpoint(
        lower_median(counts, "sensor_id", "temperature", "readings", "level")
    )
    deviations = lookup_join(counts, medians, "sensor_id", match_nulls=True).selectExpr(
        "sensor_id", "abs(temperature - level) AS distance", "readings"
    )
    mads = lower_median(deviations, "sensor_id", "distance", "readings", "spread")
    sensor_stats = checkpoint(lookup_join(mads, medians, "sensor_id", match_nulls=True))
    is_spike = f"abs({finite_or_null('temperature')} - level) > {SPIKE_MAD_THRESHOLD} * spread AS is_spike"
    readings_with_stats = lookup_join(
        readings, sensor_stats, "sensor_id", match_nulls=True
    )
    return readings_with_stats.selectExpr(
        *_READING_COLUMNS, "level", "spread", is_spike
    )
