WITH {{silver}},
{{gold}}
SELECT round(CAST(sum(round(response_hours * 3600)) AS DOUBLE) / CAST(nullif(count(response_hours), 0) * 3600 AS DOUBLE), 1) AS mean_hours,
       round(quantile_cont(response_hours, 0.5), 1) AS median_hours,
       round(quantile_cont(response_hours, 0.25), 1) AS p25_hours,
       round(quantile_cont(response_hours, 0.75), 1) AS p75_hours,
       round(quantile_cont(response_hours, 0.95), 1) AS p95_hours,
       round(100.0 * count(*) FILTER (WHERE response_hours <= 24) / count(*), 1) AS same_day_pct,
       round(100.0 * count(*) FILTER (WHERE response_hours > 72) / count(*), 1) AS sla_breach_pct
FROM fact WHERE response_hours IS NOT NULL AND response_hours >= 0
