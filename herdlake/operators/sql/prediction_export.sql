-- Distinct stored health predictions with ISO-8601 UTC times.
SELECT cow_id,
  strftime(timezone('UTC', feature_hour), '%Y-%m-%dT%H:%M:%SZ') AS feature_hour,
  predicted_label, predicted_value,
  strftime(timezone('UTC', prediction_time), '%Y-%m-%dT%H:%M:%SZ') AS prediction_time
FROM (SELECT DISTINCT * FROM model_predictions WHERE model = 'cow_health')
