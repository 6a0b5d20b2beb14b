-- Latest agreed fertility label per cow-hour joined to its hourly means.
WITH features AS (__FEATURES__),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY cow_id, feature_hour ORDER BY recorded_at DESC NULLS LAST) AS rk
  FROM fertility_labels WHERE label IS NOT NULL
),
agreed AS (
  SELECT cow_id, feature_hour, min(label) AS label
  FROM ranked WHERE rk = 1 GROUP BY 1, 2 HAVING min(label) = max(label)
)
SELECT a.cow_id, a.feature_hour, f.avg_activity_level, f.avg_temperature, f.avg_rumination_minutes, a.label
FROM agreed a JOIN features f ON f.cow_id = a.cow_id AND f.feature_hour = a.feature_hour
