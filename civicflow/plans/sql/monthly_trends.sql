WITH {{silver}},
{{gold}}
SELECT CAST(created_year AS VARCHAR) || '-' || lpad(CAST(created_month AS VARCHAR), 2, '0') AS month, complaint_category, CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM mart_complaint_trends GROUP BY created_year, created_month, complaint_category
