"""DuckDB reference queries for the sensor jobs, run against the landing tables."""

CONVERTED_READINGS = """
SELECT sensor_id, read_at, temperature AS celsius, temperature * 1.8::DOUBLE + 32 AS fahrenheit
FROM sensor_readings WHERE isfinite(temperature) AND temperature >= -273.15::DOUBLE"""

MARKED_SPIKES = """
WITH usable AS (SELECT sensor_id, temperature FROM sensor_readings WHERE isfinite(temperature)),
levels AS (
    SELECT sensor_id, list(temperature ORDER BY temperature)[(count(*) + 1) // 2] AS level
    FROM usable GROUP BY sensor_id
),
norms AS (
    SELECT l.sensor_id, level, list_sort(list(abs(temperature - level)))[(count(*) + 1) // 2] AS spread
    FROM usable AS u JOIN levels AS l ON u.sensor_id IS NOT DISTINCT FROM l.sensor_id GROUP BY l.sensor_id, level
)
SELECT r.sensor_id, read_at, temperature, level, spread,
       IF(isfinite(temperature), abs(temperature - level) > 8 * spread, NULL) AS is_spike
FROM sensor_readings AS r LEFT JOIN norms AS n ON r.sensor_id IS NOT DISTINCT FROM n.sensor_id"""
