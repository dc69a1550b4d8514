WITH {{silver}},
{{gold}}
SELECT borough, complaint_category, ((2 * sum(CAST(round(sla_breach_rate_pct * 1000) AS BIGINT)) + 100 * count(sla_breach_rate_pct)) // nullif(200 * count(sla_breach_rate_pct), 0)) / 10.0 AS sla_breach_rate_pct,
       CAST(sum(total_closed_requests) AS BIGINT) AS total_requests
FROM mart_response_time_by_borough WHERE borough IS NOT NULL GROUP BY borough, complaint_category
