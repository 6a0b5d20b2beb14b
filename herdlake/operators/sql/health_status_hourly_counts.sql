-- Cows per hour in each health status.
WITH features AS (__FEATURES__)
SELECT feature_hour, health_status, count(*) AS cows FROM features GROUP BY 1, 2
