-- Ranked probability score and band coverage of each probabilistic run's sample paths.
WITH paths AS (
  SELECT run_id, unique_id, ds, coalesce(list(value) FILTER (WHERE NOT isnan(value)), []) AS x
  FROM (SELECT DISTINCT ON (run_id, unique_id, sample_id, ds) * FROM forecast_samples)
  JOIN (SELECT DISTINCT location_id FROM zones)
    ON CASE WHEN regexp_full_match(unique_id, '0|[1-9][0-9]*') THEN TRY_CAST(unique_id AS BIGINT) END = location_id
  GROUP BY 1, 2, 3
),
hourly AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS ds, CAST(pu_location_id AS VARCHAR) AS unique_id, count(*) AS n
  FROM trips
  WHERE file_month IN (DATE '2019-01-01', DATE '2019-02-01')
    AND date_trunc('month', tpep_pickup_datetime) = file_month
    AND fare_amount > 0 AND NOT isnan(fare_amount) AND trip_distance > 0 AND NOT isnan(trip_distance)
  GROUP BY ALL
),
scored AS (
  SELECT run_id, x, CASE WHEN ds >= DATE '2019-01-01' AND ds < DATE '2019-03-01' THEN CAST(coalesce(n, 0) AS DOUBLE) END AS y
  FROM paths LEFT JOIN hourly USING (unique_id, ds)
),
measured AS (
  SELECT run_id, len(x) AS m, y,
         list_avg(list_transform(x, lambda a: abs(a - y)))
           - list_avg(flatten(list_transform(x, lambda a: list_transform(x, lambda b: abs(a - b))))) / 2 AS crps,
         y BETWEEN list_aggregate(x, 'quantile_cont', 0.1) - 1e-9 AND list_aggregate(x, 'quantile_cont', 0.9) + 1e-9 AS covered
  FROM scored
)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE m = 0) AS n_missing,
       coalesce(sum(crps), 0.0) AS sum_crps, coalesce(sum(y), 0.0) AS sum_actual,
       coalesce(100 * coalesce(sum(crps), 0) / nullif(sum(y), 0), 0.0) AS crps_pct,
       100 * avg(CAST(covered AS INTEGER)) AS coverage_pct
FROM measured GROUP BY 1
