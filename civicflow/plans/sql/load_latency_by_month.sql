-- Delay from creation to first load stamp per request, summarised per creation month.
WITH first_load AS (
  SELECT unique_key, min(timezone('UTC', created_date)) AS created, min(timezone('UTC', _pipeline_loaded_at)) AS loaded
  FROM request_history WHERE _pipeline_loaded_at IS NOT NULL GROUP BY unique_key
),
delays AS (
  SELECT CAST(year(created) AS INTEGER) AS created_year, CAST(month(created) AS INTEGER) AS created_month,
         greatest((epoch_us(loaded) - epoch_us(created)) // 1000000, 0) AS delay
  FROM first_load
)
SELECT created_year, created_month, count(*) AS requests,
       round(100.0 * count(*) FILTER (WHERE delay > 86400) / count(*), 1) AS late_pct,
       round(quantile_cont(delay / 3600.0, 0.5), 1) AS median_delay_hours,
       round(quantile_cont(delay / 3600.0, 0.95), 1) AS p95_delay_hours
FROM delays GROUP BY created_year, created_month ORDER BY created_year, created_month
