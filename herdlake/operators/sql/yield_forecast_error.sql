-- Stored next-day milk-yield forecasts scored against actual daily mean yield.
WITH daily AS (__DAILY__),
f AS (
  SELECT DISTINCT * FROM model_predictions
  WHERE model = 'milk_yield' AND predicted_value IS NOT NULL
),
j AS (
  SELECT f.prediction_time, f.predicted_value, d.daily_avg_milk_yield AS actual
  FROM f LEFT JOIN daily d
    ON d.cow_id = TRY_CAST(regexp_extract(f.cow_id, '^cow_(\d+)$', 1) AS BIGINT)
   AND d.day = CAST(timezone('UTC', f.feature_hour) AS DATE)
)
SELECT prediction_time, count(*) AS forecasts, count(actual) AS matched,
  avg(CASE WHEN actual IS NOT NULL THEN abs(predicted_value - actual) END) AS mean_abs_error,
  avg(CASE WHEN actual IS NOT NULL THEN predicted_value - actual END) AS mean_error
FROM j GROUP BY 1
