-- Change in daily trips between every two boroughs from 2019-02-02 on, against routes outside Manhattan.
WITH daily AS (
  SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough,
         coalesce(p.borough = 'Manhattan', false) OR coalesce(d.borough = 'Manhattan', false) AS is_charged,
         count(*) FILTER (WHERE tpep_pickup_datetime < DATE '2019-02-02') / 32 AS trips_before,
         count(*) FILTER (WHERE tpep_pickup_datetime >= DATE '2019-02-02') / 27 AS trips_after
  FROM trips
  JOIN zones p ON p.location_id = pu_location_id
  JOIN zones d ON d.location_id = do_location_id
  WHERE file_month IN (DATE '2019-01-01', DATE '2019-02-01')
    AND date_trunc('month', tpep_pickup_datetime) = file_month
    AND fare_amount > 0 AND NOT isnan(fare_amount)
  GROUP BY ALL
),
free AS (SELECT sum(trips_before) AS b, sum(trips_after) AS a FROM daily WHERE NOT is_charged)
SELECT pickup_borough, dropoff_borough, is_charged, trips_before, trips_after,
       100 * (trips_after / nullif(trips_before, 0) - 1) AS change_pct,
       100 * (trips_after / nullif(trips_before, 0) / nullif(a / nullif(b, 0), 0) - 1) AS effect_pct
FROM daily CROSS JOIN free
