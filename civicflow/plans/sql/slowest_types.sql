WITH {{silver}},
{{gold}}
SELECT complaint_category, ((2 * sum(CAST(round(avg_response_hours * 1000) AS BIGINT)) + 100 * count(avg_response_hours)) // nullif(200 * count(avg_response_hours), 0)) / 10.0 AS avg_response_hours,
       ((2 * sum(CAST(round(p95_response_hours * 1000) AS BIGINT)) + 100 * count(p95_response_hours)) // nullif(200 * count(p95_response_hours), 0)) / 10.0 AS p95_response_hours, ((2 * sum(CAST(round(sla_breach_rate_pct * 1000) AS BIGINT)) + 100 * count(sla_breach_rate_pct)) // nullif(200 * count(sla_breach_rate_pct), 0)) / 10.0 AS sla_breach_rate_pct,
       CAST(sum(total_closed_requests) AS BIGINT) AS total_requests
FROM mart_response_time_by_borough GROUP BY complaint_category
ORDER BY avg_response_hours DESC NULLS LAST, complaint_category ASC LIMIT 15
