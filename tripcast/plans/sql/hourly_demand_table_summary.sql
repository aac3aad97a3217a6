-- Five smallest rows by key of the hourly table plus its row count.
WITH kept AS (
  SELECT * FROM trips
  WHERE file_month = DATE '2019-01-01'
    AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'
    AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND trip_distance > 0 AND NOT isnan(trip_distance)
),
hourly AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
         pu_location_id AS pickup_zone_id,
         CAST(count(*) AS BIGINT) AS total_trips,
         CAST((2 * CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) + count(fare_amount)) // (2 * count(fare_amount)) AS DOUBLE) / 100 AS avg_fare,
         CAST((2 * CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) * 100 AS HUGEINT) + count(trip_distance)) // (2 * count(trip_distance)) AS DOUBLE) / 100 AS avg_distance
  FROM kept GROUP BY 1, 2
)
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM hourly) AS table_rows
FROM hourly ORDER BY pickup_hour, pickup_zone_id LIMIT 5
