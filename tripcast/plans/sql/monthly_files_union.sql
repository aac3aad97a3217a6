-- January and February deliveries, each cut to its own month, copies kept.
SELECT file_month, tpep_pickup_datetime, pu_location_id, fare_amount FROM trips
WHERE file_month = DATE '2019-01-01'
  AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND tpep_pickup_datetime < TIMESTAMP '2019-02-01'
UNION ALL
SELECT file_month, tpep_pickup_datetime, pu_location_id, fare_amount FROM trips
WHERE file_month = DATE '2019-02-01'
  AND tpep_pickup_datetime >= TIMESTAMP '2019-02-01' AND tpep_pickup_datetime < TIMESTAMP '2019-03-01'
