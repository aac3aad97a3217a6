-- The day that splits each borough's share of daily trips into the two most even parts.
WITH trips_by_day AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS ride_date, borough, count(*) AS n
  FROM trips JOIN zones ON location_id = pu_location_id
  WHERE file_month IN (DATE '2019-01-01', DATE '2019-02-01')
    AND date_trunc('month', tpep_pickup_datetime) = file_month
    AND fare_amount > 0 AND NOT isnan(fare_amount)
  GROUP BY ALL
),
shares AS (
  SELECT b.borough, d.ride_date, 100 * coalesce(t.n, 0) / d.n AS share
  FROM (SELECT DISTINCT borough FROM trips_by_day) b
  CROSS JOIN (SELECT ride_date, sum(n) AS n FROM trips_by_day GROUP BY 1) d
  LEFT JOIN trips_by_day t ON t.ride_date = d.ride_date AND t.borough IS NOT DISTINCT FROM b.borough
),
splits AS (
  SELECT l.borough, r.ride_date AS shift_date,
         avg(l.share) FILTER (WHERE l.ride_date < r.ride_date) AS share_before,
         avg(l.share) FILTER (WHERE l.ride_date >= r.ride_date) AS share_after,
         var_pop(l.share) * count(*) AS whole,
         var_pop(l.share) FILTER (WHERE l.ride_date < r.ride_date) * count(*) FILTER (WHERE l.ride_date < r.ride_date)
           + var_pop(l.share) FILTER (WHERE l.ride_date >= r.ride_date) * count(*) FILTER (WHERE l.ride_date >= r.ride_date) AS rest
  FROM shares l JOIN shares r ON l.borough IS NOT DISTINCT FROM r.borough
  GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE l.ride_date < r.ride_date) >= 7 AND count(*) FILTER (WHERE l.ride_date >= r.ride_date) >= 7
     AND min(l.share) <> max(l.share)
),
best AS (SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY borough ORDER BY round(rest / whole, 12), shift_date) = 1)
SELECT b.borough, shift_date, share_before, share_after, 1 - rest / whole AS explained
FROM (SELECT DISTINCT borough FROM trips_by_day) b LEFT JOIN best ON b.borough IS NOT DISTINCT FROM best.borough
