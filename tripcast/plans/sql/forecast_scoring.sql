-- Latest forecast per model, series and hour with the zone's actual hourly trips.
WITH valid AS (
  SELECT r.*, z.location_id AS zone_id FROM forecast_runs r
  JOIN (SELECT DISTINCT location_id FROM zones) z
    ON CASE WHEN regexp_full_match(r.unique_id, '0|[1-9][0-9]*') THEN TRY_CAST(r.unique_id AS BIGINT) END = z.location_id
),
typed AS (
  SELECT DISTINCT run_id, model, unique_id, zone_id, ds,
         CASE WHEN isnan(forecast) THEN NULL ELSE forecast END AS forecast, created_at
  FROM valid
),
latest AS (
  SELECT model, unique_id, ds, forecast, run_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY model, unique_id, ds ORDER BY created_at DESC, run_id DESC) AS rn
    FROM typed) WHERE rn = 1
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
  SELECT l.model, l.unique_id, l.ds, l.forecast,
         CASE WHEN l.ds >= TIMESTAMP '2019-01-01' AND l.ds < TIMESTAMP '2019-03-01'
              THEN CAST(coalesce(h.total_trips, 0) AS DOUBLE) END AS y
  FROM latest l LEFT JOIN hourly h
    ON h.pickup_zone_id = CAST(l.unique_id AS BIGINT) AND h.pickup_hour = l.ds
)
SELECT * FROM scored
