WITH {{silver}},
{{gold}}
SELECT complaint_category, created_hour AS hour, CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM mart_seasonal_patterns GROUP BY complaint_category, created_hour
