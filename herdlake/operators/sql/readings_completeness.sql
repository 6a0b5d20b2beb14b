-- Per UTC day of hour_ts: total, complete, incomplete and complete-with-NaN readings.
WITH r AS (
  SELECT CAST(timezone('UTC', hour_ts) AS DATE) AS day,
    (cow_id IS NOT NULL AND sensor_id_transformed IS NOT NULL AND timestamp IS NOT NULL
     AND hour_ts IS NOT NULL AND is_ruminating IS NOT NULL AND temperature IS NOT NULL
     AND humidity IS NOT NULL AND activity_level IS NOT NULL AND heart_rate IS NOT NULL
     AND rumination_minutes IS NOT NULL AND milk_yield IS NOT NULL) AS complete,
    (coalesce(isnan(temperature), false) OR coalesce(isnan(humidity), false)
     OR coalesce(isnan(activity_level), false) OR coalesce(isnan(heart_rate), false)
     OR coalesce(isnan(rumination_minutes), false) OR coalesce(isnan(milk_yield), false)) AS has_nan
  FROM readings
)
SELECT day, count(*) AS total_rows, count_if(complete) AS complete_rows,
  count_if(NOT complete) AS incomplete_rows, count_if(complete AND has_nan) AS nan_rows
FROM r GROUP BY day
