-- Stretches of more than six hours between a collar's readings, or since its last one.
WITH seen AS (
  SELECT DISTINCT sensor_id_transformed, timestamp AS silent_from FROM readings
  WHERE sensor_id_transformed IS NOT NULL AND NOT isnan(timestamp)
),
steps AS (
  SELECT *, lead(silent_from) OVER (PARTITION BY sensor_id_transformed ORDER BY silent_from) AS silent_to FROM seen
)
SELECT *, coalesce(silent_to, (SELECT max(silent_from) FROM seen)) - silent_from AS silent_seconds
FROM steps WHERE coalesce(silent_to, (SELECT max(silent_from) FROM seen)) - silent_from > 6 * 3600
