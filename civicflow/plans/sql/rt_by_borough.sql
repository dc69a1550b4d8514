WITH {{silver}},
{{gold}}
SELECT borough, ((2 * sum(CAST(round(median_response_hours * 1000) AS BIGINT)) + 100 * count(median_response_hours)) // nullif(200 * count(median_response_hours), 0)) / 10.0 AS median_response_hours, ((2 * sum(CAST(round(avg_response_hours * 1000) AS BIGINT)) + 100 * count(avg_response_hours)) // nullif(200 * count(avg_response_hours), 0)) / 10.0 AS avg_response_hours,
       ((2 * sum(CAST(round(p95_response_hours * 1000) AS BIGINT)) + 100 * count(p95_response_hours)) // nullif(200 * count(p95_response_hours), 0)) / 10.0 AS p95_response_hours, ((2 * sum(CAST(round(sla_breach_rate_pct * 1000) AS BIGINT)) + 100 * count(sla_breach_rate_pct)) // nullif(200 * count(sla_breach_rate_pct), 0)) / 10.0 AS sla_breach_rate_pct
FROM mart_response_time_by_borough WHERE borough IS NOT NULL GROUP BY borough ORDER BY median_response_hours
