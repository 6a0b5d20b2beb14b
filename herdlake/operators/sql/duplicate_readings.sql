-- Groups of readings equal in all 14 columns with two or more copies.
SELECT cow_id, temperature, humidity, timestamp, hour_ts, activity_level, heart_rate,
  rumination_minutes, location_x, location_y, milk_yield, is_ruminating,
  sensor_id_transformed, temperature_unit, count(*) AS copies
FROM readings
GROUP BY ALL
HAVING count(*) >= 2
