-- Each cow-hour's means beside the herd's means of that hour.
WITH hourly AS (__HOURLY__),
herd AS (__HERD__)
SELECT h.cow_id, h.hour_ts,
  h.avg_temperature, h.avg_humidity, h.avg_activity_level, h.avg_heart_rate,
  h.avg_rumination_minutes, h.avg_milk_yield,
  b.herd_avg_temperature, b.herd_avg_humidity, b.herd_avg_activity_level,
  b.herd_avg_heart_rate, b.herd_avg_rumination, b.herd_avg_milk_yield
FROM hourly h JOIN herd b ON h.hour_ts = b.hour_ts
