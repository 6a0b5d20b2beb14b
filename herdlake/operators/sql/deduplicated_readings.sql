-- Every distinct reading once.
SELECT DISTINCT cow_id, temperature, humidity, timestamp, hour_ts, activity_level, heart_rate, rumination_minutes,
  location_x, location_y, milk_yield, is_ruminating, sensor_id_transformed, temperature_unit
FROM readings
