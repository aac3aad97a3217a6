-- Per model, series and hour, the valid forecast of the newest run.
WITH valid AS (
  SELECT r.*, z.location_id AS zone_id FROM forecast_runs r
  JOIN (SELECT DISTINCT location_id FROM zones) z
    ON CASE WHEN regexp_full_match(r.unique_id, '0|[1-9][0-9]*') THEN TRY_CAST(r.unique_id AS BIGINT) END = z.location_id
),
typed AS (
  SELECT DISTINCT run_id, model, unique_id, zone_id, ds,
         CASE WHEN isnan(forecast) THEN NULL ELSE forecast END AS forecast, created_at
  FROM valid
)
SELECT model, unique_id, ds, forecast, run_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY model, unique_id, ds ORDER BY created_at DESC, run_id DESC) AS rn
    FROM typed) WHERE rn = 1
