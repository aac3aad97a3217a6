-- Top-20 panel filled to the complete hourly grid with zeros.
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
),
top AS (
  SELECT pickup_zone_id, grand_total FROM (
    SELECT pickup_zone_id, CAST(sum(total_trips) AS BIGINT) AS grand_total FROM hourly GROUP BY 1
  ) ORDER BY grand_total DESC, pickup_zone_id LIMIT 20
),
panel AS (
  SELECT CAST(pickup_zone_id AS VARCHAR) AS unique_id, pickup_hour AS ds, total_trips AS y
  FROM hourly WHERE pickup_zone_id IN (SELECT pickup_zone_id FROM top)
),
dense AS (
  SELECT g.unique_id, g.ds, CAST(coalesce(p.y, 0) AS BIGINT) AS y
  FROM (SELECT DISTINCT unique_id FROM panel) u
  JOIN LATERAL (SELECT u.unique_id, unnest(generate_series((SELECT min(ds) FROM panel), (SELECT max(ds) FROM panel), INTERVAL 1 HOUR)) AS ds) g ON true
  LEFT JOIN panel p ON p.unique_id = g.unique_id AND p.ds = g.ds
)
SELECT * FROM dense
