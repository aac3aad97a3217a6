-- Rejected trips with the first rule each breaks.
SELECT * FROM (
  SELECT *, CASE
      WHEN date_trunc('month', tpep_pickup_datetime) <> date_trunc('month', file_month) THEN 'outside_file_month'
      WHEN NOT coalesce(fare_amount > 0 AND NOT isnan(fare_amount), false) THEN 'fare_not_positive'
      WHEN NOT coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false) THEN 'distance_not_positive'
    END AS reason
  FROM trips
) WHERE reason IS NOT NULL
