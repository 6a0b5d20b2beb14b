-- Unweighted means of each cow's hourly means per UTC day.
WITH hourly AS (__HOURLY__)
SELECT
  cow_id,
  CAST(to_timestamp(floor(epoch(hour_ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  avg(avg_temperature) AS daily_avg_temp,
  avg(avg_humidity) AS daily_avg_humidity,
  avg(avg_activity_level) AS daily_avg_activity,
  avg(avg_heart_rate) AS daily_avg_heart_rate,
  avg(avg_rumination_minutes) AS daily_avg_rumination,
  avg(avg_milk_yield) AS daily_avg_milk_yield,
  sum(ruminating_count)::BIGINT AS daily_ruminating_count,
  sum(records_count)::BIGINT AS daily_record_count
FROM hourly
GROUP BY 1, 2
