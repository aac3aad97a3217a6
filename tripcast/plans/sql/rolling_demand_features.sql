-- Trailing mean and spread of every zone's hourly demand over the past 24 and 168 hours.
WITH hourly AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS ds, CAST(pu_location_id AS VARCHAR) AS unique_id, count(*) AS y
  FROM trips
  WHERE file_month IN (DATE '2019-01-01', DATE '2019-02-01')
    AND date_trunc('month', tpep_pickup_datetime) = file_month
    AND fare_amount > 0 AND NOT isnan(fare_amount) AND trip_distance > 0 AND NOT isnan(trip_distance)
  GROUP BY ALL
),
dense AS (
  SELECT unique_id, ds, CAST(coalesce(y, 0) AS BIGINT) AS y
  FROM (SELECT DISTINCT unique_id FROM hourly)
  CROSS JOIN (SELECT unnest(generate_series((SELECT min(ds) FROM hourly), (SELECT max(ds) FROM hourly), INTERVAL 1 HOUR)) AS ds)
  LEFT JOIN hourly USING (unique_id, ds)
)
SELECT unique_id, ds, y,
       CASE WHEN count(*) OVER d = 24 THEN avg(y) OVER d END AS mean_24,
       CASE WHEN count(*) OVER d = 24 THEN stddev_samp(y) OVER d END AS std_24,
       CASE WHEN count(*) OVER w = 168 THEN avg(y) OVER w END AS mean_168,
       CASE WHEN count(*) OVER w = 168 THEN stddev_samp(y) OVER w END AS std_168
FROM dense
WINDOW d AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
