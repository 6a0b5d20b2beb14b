-- Unweighted means of each cow's hourly means per epoch-aligned six-hour bucket.
WITH hourly AS (__HOURLY__)
SELECT
  cow_id,
  to_timestamp(floor(epoch(hour_ts) / 21600) * 21600) AS six_hour_window,
  avg(avg_temperature) AS six_hour_avg_temp,
  avg(avg_humidity) AS six_hour_avg_humidity,
  avg(avg_activity_level) AS six_hour_avg_activity,
  avg(avg_heart_rate) AS six_hour_avg_heart_rate,
  avg(avg_rumination_minutes) AS six_hour_avg_rumination,
  avg(avg_milk_yield) AS six_hour_avg_milk_yield,
  sum(ruminating_count)::BIGINT AS six_hour_ruminating_count,
  sum(records_count)::BIGINT AS six_hour_record_count
FROM hourly
GROUP BY 1, 2
