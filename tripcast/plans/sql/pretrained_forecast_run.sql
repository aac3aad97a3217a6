-- Path median of the seasonal-cycle sampler merged with the seasonal naive forecast
-- and the test actual, for the gap-filled top-20 series.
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
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS rn FROM dense
),
train AS (
  SELECT unique_id, ds, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS i FROM ranked WHERE rn > 168
),
meta AS (SELECT unique_id, max(ds) AS last_ds, count(*) AS n FROM train GROUP BY 1),
idx AS (
  SELECT m.unique_id, m.last_ds, s.j, h.k,
         CASE WHEN m.n // 24 = 0 THEN m.n
              ELSE m.n - (((s.j - 1) % (m.n // 24)) + 1) * 24 + ((h.k - 1) % 24) + 1 END AS src
  FROM meta m, range(1, 21) s(j), range(1, 169) h(k)
),
paths AS (
  SELECT x.unique_id, CAST(x.j AS INTEGER) AS sample_id, x.last_ds + x.k * INTERVAL 1 HOUR AS ds,
         CAST(t.y AS DOUBLE) AS value
  FROM idx x JOIN train t ON t.unique_id = x.unique_id AND t.i = x.src
),
med AS (SELECT unique_id, ds, quantile_cont(value, 0.5) AS pretrained_median FROM paths GROUP BY 1, 2),
steps AS (
  SELECT m.unique_id, h.k, m.last_ds + h.k * INTERVAL 1 HOUR AS ds, m.n FROM meta m, range(1, 169) h(k)
),
naive AS (
  SELECT s.unique_id, s.ds, CASE WHEN s.n >= 24 THEN CAST(t.y AS DOUBLE) END AS seasonal_naive
  FROM steps s LEFT JOIN train t ON t.unique_id = s.unique_id AND t.i = s.n - 24 + ((s.k - 1) % 24) + 1
),
test AS (SELECT unique_id, ds, CAST(y AS DOUBLE) AS y FROM ranked WHERE rn <= 168)
SELECT n.unique_id, n.ds, n.seasonal_naive, m.pretrained_median, t.y
FROM naive n LEFT JOIN med m USING (unique_id, ds) LEFT JOIN test t USING (unique_id, ds)
