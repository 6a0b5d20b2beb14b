-- Runs of at least three consecutive observed cow-hours that are not healthy.
WITH features AS (__FEATURES__),
marked AS (
  SELECT cow_id, feature_hour, health_status, health_status <> 'healthy' AS sick,
    row_number() OVER (PARTITION BY cow_id ORDER BY feature_hour)
      - row_number() OVER (PARTITION BY cow_id, health_status <> 'healthy' ORDER BY feature_hour) AS island
  FROM features
)
SELECT cow_id, min(feature_hour) AS start_hour, max(feature_hour) AS end_hour, count(*) AS hours,
  count_if(health_status = 'at-risk') AS at_risk_hours
FROM marked WHERE sick
GROUP BY cow_id, island
HAVING count(*) >= 3
