-- The herd's unweighted mean of cows' hourly means, per hour.
WITH hourly AS (__HOURLY__)
SELECT
  hour_ts,
  avg(avg_temperature) AS herd_avg_temperature,
  avg(avg_humidity) AS herd_avg_humidity,
  avg(avg_activity_level) AS herd_avg_activity_level,
  avg(avg_heart_rate) AS herd_avg_heart_rate,
  avg(avg_rumination_minutes) AS herd_avg_rumination,
  avg(avg_milk_yield) AS herd_avg_milk_yield
FROM hourly
GROUP BY 1
