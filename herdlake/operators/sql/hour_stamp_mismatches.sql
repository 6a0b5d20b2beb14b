-- Readings whose hour stamp is not the UTC hour of their timestamp.
SELECT cow_id, timestamp, hour_ts, reading_hour FROM (
  SELECT cow_id, timestamp, hour_ts,
    CASE WHEN NOT isnan(timestamp) THEN to_timestamp(floor(timestamp / 3600) * 3600) END AS reading_hour
  FROM readings WHERE timestamp IS NOT NULL AND hour_ts IS NOT NULL
) WHERE hour_ts IS DISTINCT FROM reading_hour
