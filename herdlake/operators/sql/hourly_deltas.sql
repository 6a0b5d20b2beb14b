-- Heart-rate and rumination change since each cow's previous observed hour.
WITH hourly AS (__HOURLY__)
SELECT cow_id, hour_ts, avg_heart_rate, avg_rumination_minutes,
  lag(hour_ts) OVER w AS previous_hour,
  avg_heart_rate - lag(avg_heart_rate) OVER w AS heart_rate_change,
  avg_rumination_minutes - lag(avg_rumination_minutes) OVER w AS rumination_change
FROM hourly
WINDOW w AS (PARTITION BY cow_id ORDER BY hour_ts)
