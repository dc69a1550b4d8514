WITH {{silver}},
{{gold}}
SELECT agency, agency_name, agency_category, total_requests, closure_rate_pct, avg_response_hours,
       median_response_hours, p95_response_hours, performance_tier
FROM dim_agency ORDER BY total_requests DESC
