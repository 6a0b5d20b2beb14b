-- Hours whose temperature-humidity index, from the herd's own means, exceeds 94.
WITH features AS (__FEATURES__),
hours AS (
    SELECT
        feature_hour,
        avg(avg_temperature) FILTER (WHERE NOT isnan(avg_temperature)) AS herd_avg_temperature,
        avg(avg_humidity) FILTER (WHERE NOT isnan(avg_humidity)) AS herd_avg_humidity,
        count(*) AS cows,
        count(*) FILTER (WHERE temp_flag) AS fever_cows
    FROM features
    GROUP BY feature_hour
),
scored AS (
    SELECT
        *,
        (1.8 * herd_avg_temperature + 32)
            - (0.55 - 0.0055 * herd_avg_humidity) * (1.8 * herd_avg_temperature - 26) AS stress_index
    FROM hours
)
SELECT
    feature_hour, herd_avg_temperature, herd_avg_humidity, stress_index, cows, fever_cows, fever_cows / cows AS fever_share
FROM scored
WHERE stress_index > 94
