-- Cow-hours whose health status differs from the previous observed hour's.
WITH features AS (__FEATURES__),
prev AS (
  SELECT cow_id, feature_hour,
    lag(feature_hour) OVER w AS previous_hour,
    lag(health_status) OVER w AS previous_status,
    health_status
  FROM features WINDOW w AS (PARTITION BY cow_id ORDER BY feature_hour)
)
SELECT * FROM prev WHERE previous_hour IS NOT NULL AND previous_status <> health_status
