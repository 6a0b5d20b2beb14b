-- Complete readings rolled up to one row per cow and UTC hour.
SELECT
  cow_id,
  to_timestamp(floor(epoch(hour_ts) / 3600) * 3600) AS hour_ts,
  avg(temperature) AS avg_temperature,
  avg(humidity) AS avg_humidity,
  avg(activity_level) AS avg_activity_level,
  avg(heart_rate) AS avg_heart_rate,
  avg(rumination_minutes) AS avg_rumination_minutes,
  avg(milk_yield) AS avg_milk_yield,
  count_if(is_ruminating) AS ruminating_count,
  count(*) AS records_count
FROM readings
WHERE cow_id IS NOT NULL AND sensor_id_transformed IS NOT NULL
  AND timestamp IS NOT NULL AND hour_ts IS NOT NULL AND is_ruminating IS NOT NULL
  AND temperature IS NOT NULL AND humidity IS NOT NULL AND activity_level IS NOT NULL
  AND heart_rate IS NOT NULL AND rumination_minutes IS NOT NULL AND milk_yield IS NOT NULL
GROUP BY 1, 2
