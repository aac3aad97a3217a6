-- Rows per delivery month and cleaning outcome, all four outcomes per month.
WITH outcome AS (
  SELECT file_month, CASE
      WHEN date_trunc('month', tpep_pickup_datetime) <> date_trunc('month', file_month) THEN 'outside_file_month'
      WHEN NOT coalesce(fare_amount > 0 AND NOT isnan(fare_amount), false) THEN 'fare_not_positive'
      WHEN NOT coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false) THEN 'distance_not_positive'
      ELSE 'kept' END AS reason
  FROM trips
),
months AS (SELECT DISTINCT file_month FROM trips),
reasons AS (SELECT unnest(['kept', 'outside_file_month', 'fare_not_positive', 'distance_not_positive']) AS reason)
SELECT m.file_month, r.reason, CAST(count(o.reason) AS BIGINT) AS n_rows
FROM months m CROSS JOIN reasons r
LEFT JOIN outcome o ON o.file_month = m.file_month AND o.reason = r.reason
GROUP BY 1, 2
