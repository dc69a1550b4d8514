WITH {{silver}},
{{gold}}
SELECT agency_category, ((2 * sum(CAST(round(closure_rate_pct * 1000) AS BIGINT)) + 100 * count(closure_rate_pct)) // nullif(200 * count(closure_rate_pct), 0)) / 10.0 AS avg_closure_rate, ((2 * sum(CAST(round(avg_response_hours * 1000) AS BIGINT)) + 100 * count(avg_response_hours)) // nullif(200 * count(avg_response_hours), 0)) / 10.0 AS avg_response_hours,
       ((2 * sum(CAST(round(median_response_hours * 1000) AS BIGINT)) + 100 * count(median_response_hours)) // nullif(200 * count(median_response_hours), 0)) / 10.0 AS median_response_hours,
       CAST(sum(total_requests) AS BIGINT) AS total_requests, count(*) AS agency_count
FROM dim_agency GROUP BY agency_category
