-- Each cow's observed hours by health status.
WITH features AS (__FEATURES__)
SELECT cow_id, count(*) AS hours,
  count_if(health_status = 'healthy') AS healthy_hours,
  count_if(health_status = 'at-risk') AS at_risk_hours,
  count_if(health_status = 'unwell') AS unwell_hours,
  min(feature_hour) AS first_hour, max(feature_hour) AS last_hour
FROM features GROUP BY cow_id
