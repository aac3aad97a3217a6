-- Daily Manhattan and Brooklyn trips side by side with the post-cutover flag.
WITH kept AS (
  SELECT * FROM trips
  WHERE ((file_month = DATE '2019-01-01'
          AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2019-02-01')
      OR (file_month = DATE '2019-02-01'
          AND tpep_pickup_datetime >= TIMESTAMP '2019-02-01' AND tpep_pickup_datetime < TIMESTAMP '2019-03-01'))
    AND fare_amount > 0 AND NOT isnan(fare_amount)
),
daily AS (
  SELECT CAST(t.tpep_pickup_datetime AS DATE) AS ride_date, z.borough,
         CAST(count(*) AS BIGINT) AS total_trips,
         CAST((2 * CAST(sum(CAST(t.fare_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_fare
  FROM kept t JOIN zones z ON t.pu_location_id = z.location_id
  WHERE z.borough IN ('Manhattan', 'Brooklyn')
  GROUP BY 1, 2
)
SELECT ride_date,
       max(CASE WHEN borough = 'Manhattan' THEN total_trips END) AS manhattan_trips,
       max(CASE WHEN borough = 'Brooklyn' THEN total_trips END) AS brooklyn_trips,
       CAST(ride_date >= DATE '2019-02-02' AS INTEGER) AS is_post_hike
FROM daily GROUP BY ride_date
