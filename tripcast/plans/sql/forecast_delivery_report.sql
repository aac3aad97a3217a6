-- Per delivered run: rows, copies, rejected rows, missing forecasts, series, hour span.
WITH checked AS (
  SELECT r.*, z.location_id IS NOT NULL AS is_valid
  FROM forecast_runs r LEFT JOIN (SELECT DISTINCT location_id FROM zones) z
    ON CASE WHEN regexp_full_match(r.unique_id, '0|[1-9][0-9]*') THEN TRY_CAST(r.unique_id AS BIGINT) END = z.location_id
),
distinct_valid AS (
  SELECT DISTINCT run_id, model, unique_id, ds, forecast, created_at FROM checked WHERE is_valid
)
SELECT c.run_id, max(c.model) AS model, max(c.created_at) AS created_at,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checked x WHERE x.run_id = c.run_id)) AS BIGINT) AS n_copies,
       CAST(count(*) FILTER (WHERE NOT c.is_valid) AS BIGINT) AS n_invalid,
       CAST((SELECT count(*) FROM distinct_valid d WHERE d.run_id = c.run_id AND (d.forecast IS NULL OR isnan(d.forecast))) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT c.unique_id) FILTER (WHERE c.is_valid) AS BIGINT) AS n_series,
       min(c.ds) AS first_ds, max(c.ds) AS last_ds
FROM checked c GROUP BY c.run_id
