WITH {{silver}},
{{gold}}
SELECT borough, count(*) AS total_requests, round(CAST(sum(round(response_hours * 3600)) AS DOUBLE) / CAST(nullif(count(response_hours), 0) * 3600 AS DOUBLE), 1) AS avg_response_hours,
       round(quantile_cont(response_hours, 0.5), 1) AS median_response_hours,
       round(100.0 * count(*) FILTER (WHERE is_open_ticket) / count(*), 1) AS open_rate_pct,
       round(100.0 * count(*) FILTER (WHERE status = 'CLOSED') / count(*), 1) AS closure_rate_pct,
       count(DISTINCT complaint_type_key) FILTER (WHERE NOT has_null_complaint_type) AS unique_complaint_types
FROM fact WHERE borough IS NOT NULL GROUP BY borough ORDER BY total_requests DESC
