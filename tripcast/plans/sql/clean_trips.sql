-- Trips whose pickup lies in their own delivery month, with positive fare and distance.
SELECT * FROM trips
WHERE date_trunc('month', tpep_pickup_datetime) = date_trunc('month', file_month)
  AND fare_amount > 0 AND NOT isnan(fare_amount)
  AND trip_distance > 0 AND NOT isnan(trip_distance)
