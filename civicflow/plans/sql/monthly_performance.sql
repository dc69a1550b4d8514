WITH {{silver}},
{{gold}}
SELECT CAST(created_year AS VARCHAR) || '-' || lpad(CAST(created_month AS VARCHAR), 2, '0') AS month, agency, total_requests, closure_rate_pct, avg_response_hours, overdue_requests,
       performance_tier
FROM mart_agency_performance ORDER BY agency, month
