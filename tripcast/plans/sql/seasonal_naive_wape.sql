-- WAPE of the seasonal naive (season 24) forecast of the top-20 zones' last
-- 168 gap-filled hours of January, from raw trips.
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
         pu_location_id AS pickup_zone_id, count(*) AS total_trips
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
grid AS (
  SELECT u.unique_id, g.ds
  FROM (SELECT DISTINCT unique_id FROM panel) u,
       (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds FROM panel) g
),
dense AS (
  SELECT g.unique_id, g.ds, coalesce(p.y, 0) AS y FROM grid g LEFT JOIN panel p USING (unique_id, ds)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS rn FROM dense
),
train AS (
  SELECT unique_id, ds, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS i
  FROM ranked WHERE rn > 168
),
meta AS (SELECT unique_id, max(ds) AS last_ds, count(*) AS n_train FROM train GROUP BY 1),
steps AS (
  SELECT m.unique_id, t.k, m.last_ds + t.k * INTERVAL 1 HOUR AS ds, m.n_train
  FROM meta m, range(1, 169) t(k)
),
fc AS (
  SELECT s.unique_id, s.ds, CASE WHEN s.n_train >= 24 THEN CAST(t.y AS DOUBLE) END AS forecast
  FROM steps s LEFT JOIN train t
    ON t.unique_id = s.unique_id AND t.i = s.n_train - 24 + ((s.k - 1) % 24) + 1
),
scored AS (
  SELECT f.unique_id, f.ds, f.forecast, CAST(r.y AS DOUBLE) AS y
  FROM fc f LEFT JOIN (SELECT * FROM ranked WHERE rn <= 168) r USING (unique_id, ds)
)
SELECT
  CASE WHEN coalesce(sum(y), 0) = 0 THEN 0.0
       ELSE 100.0 * coalesce(sum(abs(y - forecast)), 0) / sum(y) END AS wape,
  coalesce(sum(abs(y - forecast)), 0.0) AS sum_abs_error,
  coalesce(sum(y), 0.0) AS sum_actual,
  CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE forecast IS NULL) AS BIGINT) AS n_missing_pred
FROM scored
