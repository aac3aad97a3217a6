-- WAPE per probabilistic run of its path median against actual hourly trips.
WITH med AS (
  SELECT run_id, unique_id, ds,
         quantile_cont(CASE WHEN isnan(value) THEN NULL ELSE value END, 0.5) AS median,
         CAST(count(CASE WHEN isnan(value) THEN NULL ELSE value END) AS BIGINT) AS n_samples
  FROM (SELECT DISTINCT * FROM forecast_samples) GROUP BY 1, 2, 3
),
valid AS (
  SELECT m.* FROM med m JOIN (SELECT DISTINCT location_id FROM zones) z
    ON CASE WHEN regexp_full_match(m.unique_id, '0|[1-9][0-9]*') THEN TRY_CAST(m.unique_id AS BIGINT) END = z.location_id
),
hourly AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, pu_location_id AS pickup_zone_id,
         count(*) AS total_trips
  FROM trips
  WHERE ((file_month = DATE '2019-01-01'
          AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2019-02-01')
      OR (file_month = DATE '2019-02-01'
          AND tpep_pickup_datetime >= TIMESTAMP '2019-02-01' AND tpep_pickup_datetime < TIMESTAMP '2019-03-01'))
    AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND trip_distance > 0 AND NOT isnan(trip_distance)
  GROUP BY 1, 2
),
scored AS (
  SELECT v.run_id, v.median AS forecast,
         CASE WHEN v.ds >= TIMESTAMP '2019-01-01' AND v.ds < TIMESTAMP '2019-03-01'
              THEN CAST(coalesce(h.total_trips, 0) AS DOUBLE) END AS y
  FROM valid v LEFT JOIN hourly h ON h.pickup_zone_id = CAST(v.unique_id AS BIGINT) AND h.pickup_hour = v.ds
)
SELECT run_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE forecast IS NULL) AS BIGINT) AS n_missing_pred,
       coalesce(sum(abs(y - forecast)), 0.0) AS sum_abs_error,
       coalesce(sum(y), 0.0) AS sum_actual,
       CASE WHEN coalesce(sum(y), 0) = 0 THEN 0.0 ELSE 100.0 * coalesce(sum(abs(y - forecast)), 0) / sum(y) END AS wape
FROM scored GROUP BY run_id
