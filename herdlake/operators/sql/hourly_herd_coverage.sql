-- Complete readings and distinct reporting cows per UTC hour.
SELECT to_timestamp(floor(epoch(hour_ts) / 3600) * 3600) AS hour_ts,
  count(*) AS readings, count(DISTINCT cow_id) AS cows
FROM readings
WHERE cow_id IS NOT NULL AND sensor_id_transformed IS NOT NULL
  AND timestamp IS NOT NULL AND hour_ts IS NOT NULL AND is_ruminating IS NOT NULL
  AND temperature IS NOT NULL AND humidity IS NOT NULL AND activity_level IS NOT NULL
  AND heart_rate IS NOT NULL AND rumination_minutes IS NOT NULL AND milk_yield IS NOT NULL
GROUP BY 1
