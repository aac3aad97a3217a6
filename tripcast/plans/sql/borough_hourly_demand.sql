-- Hourly trips, exact rounded mean fare and distance per borough, both deliveries.
WITH kept AS (
  SELECT * FROM trips
  WHERE ((file_month = DATE '2019-01-01'
          AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2019-02-01')
      OR (file_month = DATE '2019-02-01'
          AND tpep_pickup_datetime >= TIMESTAMP '2019-02-01' AND tpep_pickup_datetime < TIMESTAMP '2019-03-01'))
    AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND trip_distance > 0 AND NOT isnan(trip_distance)
)
SELECT date_trunc('hour', t.tpep_pickup_datetime) AS pickup_hour, z.borough,
       CAST(count(*) AS BIGINT) AS total_trips,
       CAST((2 * CAST(sum(CAST(t.fare_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_fare,
       CAST((2 * CAST(sum(CAST(t.trip_distance AS DECIMAL(18,2))) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_distance
FROM kept t JOIN zones z ON t.pu_location_id = z.location_id
GROUP BY 1, 2
