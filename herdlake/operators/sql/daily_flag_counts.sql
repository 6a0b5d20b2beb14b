-- Cow-hours and anomaly flags per UTC day.
WITH features AS (__FEATURES__)
SELECT CAST(timezone('UTC', feature_hour) AS DATE) AS day, count(*) AS cow_hours,
  count_if(temp_flag) AS temp_flags, count_if(heart_rate_flag) AS heart_rate_flags,
  count_if(rumination_flag) AS rumination_flags, count_if(low_activity_flag) AS low_activity_flags,
  count_if(sudden_drop_flag) AS sudden_drop_flags
FROM features GROUP BY 1
