-- Per cow and UTC day with a mismatch: readings, mismatched readings and the other collar ids.
SELECT cow_id, CAST(timezone('UTC', hour_ts) AS DATE) AS day,
  count(*) AS readings,
  count_if(sensor_id_transformed <> cow_id) AS mismatched_readings,
  list_sort(list_distinct(list(sensor_id_transformed) FILTER (WHERE sensor_id_transformed <> cow_id))) AS other_collars
FROM readings
WHERE cow_id IS NOT NULL AND sensor_id_transformed IS NOT NULL AND hour_ts IS NOT NULL
GROUP BY 1, 2
HAVING count_if(sensor_id_transformed <> cow_id) > 0
