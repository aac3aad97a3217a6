-- Delivered forecast rows whose series id is not canonical or names no zone.
SELECT r.run_id, r.model, r.unique_id, r.ds, r.forecast, r.created_at,
       CASE WHEN NOT regexp_full_match(r.unique_id, '0|[1-9][0-9]*') THEN 'not_canonical_id'
            ELSE 'unknown_zone' END AS reason
FROM forecast_runs r
WHERE NOT regexp_full_match(r.unique_id, '0|[1-9][0-9]*')
   OR COALESCE(TRY_CAST(r.unique_id AS BIGINT), -1) NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
