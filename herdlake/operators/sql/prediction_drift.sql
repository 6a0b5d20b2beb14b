-- Total variation distance between label shares of consecutive prediction runs.
WITH p AS (SELECT DISTINCT * FROM model_predictions WHERE predicted_label IS NOT NULL),
counts AS (SELECT model, prediction_time, predicted_label, count(*) AS n FROM p GROUP BY 1, 2, 3),
shares AS (SELECT *, sum(n) OVER (PARTITION BY model, prediction_time) AS rows FROM counts),
runs AS (SELECT DISTINCT model, prediction_time, rows FROM shares),
pairs AS (
  SELECT model, lag(prediction_time) OVER w AS baseline_time, lag(rows) OVER w AS baseline_rows,
    prediction_time AS current_time, rows AS current_rows
  FROM runs WINDOW w AS (PARTITION BY model ORDER BY prediction_time)
),
labels AS (
  SELECT DISTINCT pr.model, pr.baseline_time, pr.current_time, s.predicted_label
  FROM pairs pr JOIN shares s ON s.model = pr.model AND s.prediction_time IN (pr.baseline_time, pr.current_time)
),
d AS (
  SELECT l.model, l.baseline_time, l.current_time,
    abs(coalesce(c.n / c.rows, 0) - coalesce(b.n / b.rows, 0)) AS diff
  FROM labels l
  LEFT JOIN shares c ON c.model = l.model AND c.prediction_time = l.current_time AND c.predicted_label = l.predicted_label
  LEFT JOIN shares b ON b.model = l.model AND b.prediction_time = l.baseline_time AND b.predicted_label = l.predicted_label
)
SELECT pr.model, pr.baseline_time, pr.current_time, pr.baseline_rows::BIGINT AS baseline_rows,
  pr.current_rows::BIGINT AS current_rows, sum(d.diff) / 2 AS drift
FROM pairs pr JOIN d ON d.model = pr.model AND d.current_time = pr.current_time
WHERE pr.baseline_time IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
