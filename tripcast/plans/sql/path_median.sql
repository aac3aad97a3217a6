-- Interpolated median over distinct sample paths per run, series and hour.
SELECT run_id, unique_id, ds,
         quantile_cont(CASE WHEN isnan(value) THEN NULL ELSE value END, 0.5) AS median,
         CAST(count(CASE WHEN isnan(value) THEN NULL ELSE value END) AS BIGINT) AS n_samples
  FROM (SELECT DISTINCT * FROM forecast_samples) GROUP BY 1, 2, 3
