-- Seasonal naive forecasts of the gap-filled top-20 series with test actuals.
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
         pu_location_id AS pickup_zone_id, CAST(count(*) AS BIGINT) AS total_trips
  FROM kept GROUP BY 1, 2
),
top AS (
  SELECT pickup_zone_id FROM (
    SELECT pickup_zone_id, sum(total_trips) AS g FROM hourly GROUP BY 1
  ) ORDER BY g DESC, pickup_zone_id LIMIT 20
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
),
ranked_fc AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS rn FROM dense
),
train_fc AS (
  SELECT unique_id, ds, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS i FROM ranked_fc WHERE rn > 168
),
meta_fc AS (SELECT unique_id, max(ds) AS last_ds, count(*) AS n_train FROM train_fc GROUP BY 1),
fc AS (
  SELECT s.unique_id, s.last_ds + s.k * INTERVAL 1 HOUR AS ds,
         CASE WHEN s.n_train >= 24 THEN CAST(t.y AS DOUBLE) END AS forecast
  FROM (SELECT m.*, r.k FROM meta_fc m, range(1, 169) r(k)) s
  LEFT JOIN train_fc t ON t.unique_id = s.unique_id AND t.i = s.n_train - 24 + ((s.k - 1) % 24) + 1
),
test_t AS (
  SELECT unique_id, ds, CAST(y AS DOUBLE) AS y FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS rn FROM dense) WHERE rn <= 168
)
SELECT f.unique_id, f.ds, f.forecast AS seasonal_naive, t.y
FROM fc f LEFT JOIN test_t t USING (unique_id, ds)
