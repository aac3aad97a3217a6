-- Delivery month against wall-clock pickup month.
SELECT file_month, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) = file_month AS is_own_month,
       CAST(count(*) AS BIGINT) AS n_rows
FROM trips GROUP BY 1, 2
