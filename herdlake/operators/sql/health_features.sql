-- Hourly means, five anomaly flags and the health label per cow-hour.
-- Comparisons involving NaN are false.
WITH hourly AS (__HOURLY__),
herd AS (__HERD__),
joined AS (
  SELECT h.*, b.herd_avg_temperature, b.herd_avg_activity_level, b.herd_avg_rumination,
    h.avg_heart_rate - lag(h.avg_heart_rate) OVER w AS hr_change,
    h.avg_rumination_minutes - lag(h.avg_rumination_minutes) OVER w AS rum_change
  FROM hourly h JOIN herd b ON h.hour_ts = b.hour_ts
  WINDOW w AS (PARTITION BY h.cow_id ORDER BY h.hour_ts)
),
flags AS (
  SELECT cow_id, hour_ts AS feature_hour,
    avg_temperature, avg_humidity, avg_activity_level, avg_heart_rate, avg_rumination_minutes, avg_milk_yield,
    coalesce(avg_temperature > herd_avg_temperature + 1 AND NOT isnan(avg_temperature) AND NOT isnan(herd_avg_temperature), false) AS temp_flag,
    coalesce((avg_heart_rate < 55 OR avg_heart_rate > 90) AND NOT isnan(avg_heart_rate), false) AS heart_rate_flag,
    coalesce(avg_rumination_minutes < 0.8 * herd_avg_rumination AND NOT isnan(avg_rumination_minutes) AND NOT isnan(herd_avg_rumination), false) AS rumination_flag,
    coalesce(avg_activity_level < 0.7 * herd_avg_activity_level AND NOT isnan(avg_activity_level) AND NOT isnan(herd_avg_activity_level), false) AS low_activity_flag,
    coalesce(hr_change < -15 AND NOT isnan(hr_change), false) OR coalesce(rum_change < -30 AND NOT isnan(rum_change), false) AS sudden_drop_flag
  FROM joined
)
SELECT *,
  CASE WHEN NOT temp_flag AND NOT heart_rate_flag AND NOT rumination_flag THEN 'healthy'
       WHEN temp_flag OR heart_rate_flag THEN 'at-risk'
       ELSE 'unwell' END AS health_status
FROM flags
