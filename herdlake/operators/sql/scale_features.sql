-- Metrics filled with whole-table medians, then standardised with population deviation.
WITH fit AS (
  SELECT
    CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
    CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
    CASE WHEN NOT isnan(activity_level) THEN activity_level END AS activity_level,
    CASE WHEN NOT isnan(heart_rate) THEN heart_rate END AS heart_rate,
    CASE WHEN NOT isnan(rumination_minutes) THEN rumination_minutes END AS rumination_minutes,
    CASE WHEN NOT isnan(milk_yield) THEN milk_yield END AS milk_yield
  FROM readings 
),
app AS (
  SELECT
    CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
    CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
    CASE WHEN NOT isnan(activity_level) THEN activity_level END AS activity_level,
    CASE WHEN NOT isnan(heart_rate) THEN heart_rate END AS heart_rate,
    CASE WHEN NOT isnan(rumination_minutes) THEN rumination_minutes END AS rumination_minutes,
    CASE WHEN NOT isnan(milk_yield) THEN milk_yield END AS milk_yield,
    is_ruminating, cow_id, hour_ts
  FROM readings 
),
s AS (SELECT
    median(temperature) AS temperature_med,
    median(humidity) AS humidity_med,
    median(activity_level) AS activity_level_med,
    median(heart_rate) AS heart_rate_med,
    median(rumination_minutes) AS rumination_minutes_med,
    median(milk_yield) AS milk_yield_med
  FROM fit),
m AS (SELECT
    avg(coalesce(p.temperature, s.temperature_med)) AS temperature_mean, stddev_pop(coalesce(p.temperature, s.temperature_med)) AS temperature_dev,
    avg(coalesce(p.humidity, s.humidity_med)) AS humidity_mean, stddev_pop(coalesce(p.humidity, s.humidity_med)) AS humidity_dev,
    avg(coalesce(p.activity_level, s.activity_level_med)) AS activity_level_mean, stddev_pop(coalesce(p.activity_level, s.activity_level_med)) AS activity_level_dev,
    avg(coalesce(p.heart_rate, s.heart_rate_med)) AS heart_rate_mean, stddev_pop(coalesce(p.heart_rate, s.heart_rate_med)) AS heart_rate_dev,
    avg(coalesce(p.rumination_minutes, s.rumination_minutes_med)) AS rumination_minutes_mean, stddev_pop(coalesce(p.rumination_minutes, s.rumination_minutes_med)) AS rumination_minutes_dev,
    avg(coalesce(p.milk_yield, s.milk_yield_med)) AS milk_yield_mean, stddev_pop(coalesce(p.milk_yield, s.milk_yield_med)) AS milk_yield_dev
  FROM fit p, s)
SELECT
  CASE WHEN m.temperature_dev = 0 THEN 0.0 ELSE (coalesce(a.temperature, s.temperature_med) - m.temperature_mean) / m.temperature_dev END AS temperature,
  CASE WHEN m.humidity_dev = 0 THEN 0.0 ELSE (coalesce(a.humidity, s.humidity_med) - m.humidity_mean) / m.humidity_dev END AS humidity,
  CASE WHEN m.activity_level_dev = 0 THEN 0.0 ELSE (coalesce(a.activity_level, s.activity_level_med) - m.activity_level_mean) / m.activity_level_dev END AS activity_level,
  CASE WHEN m.heart_rate_dev = 0 THEN 0.0 ELSE (coalesce(a.heart_rate, s.heart_rate_med) - m.heart_rate_mean) / m.heart_rate_dev END AS heart_rate,
  CASE WHEN m.rumination_minutes_dev = 0 THEN 0.0 ELSE (coalesce(a.rumination_minutes, s.rumination_minutes_med) - m.rumination_minutes_mean) / m.rumination_minutes_dev END AS rumination_minutes,
  CASE WHEN m.milk_yield_dev = 0 THEN 0.0 ELSE (coalesce(a.milk_yield, s.milk_yield_med) - m.milk_yield_mean) / m.milk_yield_dev END AS milk_yield,
  a.is_ruminating, a.cow_id, a.hour_ts
FROM app a, s, m
