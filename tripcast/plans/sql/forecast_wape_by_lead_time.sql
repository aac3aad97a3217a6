-- WAPE per model of the newest forecast whose run started a number of days before each hour.
WITH typed AS (
  SELECT DISTINCT run_id, model, unique_id, ds, CASE WHEN isnan(forecast) THEN NULL ELSE forecast END AS forecast, created_at
  FROM forecast_runs JOIN (SELECT DISTINCT location_id FROM zones)
    ON CASE WHEN regexp_full_match(unique_id, '0|[1-9][0-9]*') THEN TRY_CAST(unique_id AS BIGINT) END = location_id
),
in_hand AS (
  SELECT model, lead_days, unique_id, ds, forecast
  FROM typed
  JOIN (SELECT run_id, min(ds) AS started FROM forecast_runs GROUP BY 1) USING (run_id)
  JOIN (SELECT unnest(range(7)) AS lead_days) ON started + to_days(CAST(lead_days AS INTEGER)) <= ds
  QUALIFY row_number() OVER (PARTITION BY model, lead_days, unique_id, ds ORDER BY started DESC, created_at DESC, run_id DESC) = 1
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
  SELECT model, lead_days, forecast,
         CASE WHEN ds >= DATE '2019-01-01' AND ds < DATE '2019-03-01' THEN CAST(coalesce(n, 0) AS DOUBLE) END AS y
  FROM in_hand LEFT JOIN hourly USING (unique_id, ds)
)
SELECT model, CAST(lead_days AS INTEGER) AS lead_days, count(*) AS n_rows,
       count(*) FILTER (WHERE forecast IS NULL) AS n_missing_pred,
       coalesce(sum(abs(y - forecast)), 0.0) AS sum_abs_error,
       coalesce(sum(y), 0.0) AS sum_actual,
       coalesce(100 * coalesce(sum(abs(y - forecast)), 0) / nullif(sum(y), 0), 0.0) AS wape
FROM scored GROUP BY 1, 2
