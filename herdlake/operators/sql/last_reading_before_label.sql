-- Fertility observations with the cow's last complete reading before them; null where tied readings disagree.
WITH moments AS (
  SELECT cow_id, timestamp AS reading_timestamp,
    CASE WHEN count(DISTINCT temperature) = 1 THEN min(temperature) END AS temperature,
    CASE WHEN count(DISTINCT activity_level) = 1 THEN min(activity_level) END AS activity_level,
    CASE WHEN count(DISTINCT rumination_minutes) = 1 THEN min(rumination_minutes) END AS rumination_minutes
  FROM readings
  WHERE cow_id IS NOT NULL AND sensor_id_transformed IS NOT NULL AND NOT isnan(timestamp)
    AND hour_ts IS NOT NULL AND is_ruminating IS NOT NULL AND temperature IS NOT NULL
    AND humidity IS NOT NULL AND activity_level IS NOT NULL AND heart_rate IS NOT NULL
    AND rumination_minutes IS NOT NULL AND milk_yield IS NOT NULL
  GROUP BY cow_id, timestamp
)
SELECT l.cow_id, l.feature_hour, l.label, l.recorded_at,
  m.reading_timestamp, m.temperature, m.activity_level, m.rumination_minutes
FROM fertility_labels l ASOF LEFT JOIN moments m
  ON l.cow_id = m.cow_id AND epoch(l.feature_hour) > m.reading_timestamp
