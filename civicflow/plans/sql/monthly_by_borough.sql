WITH {{silver}},
{{gold}}
SELECT borough, CAST(created_year AS VARCHAR) || '-' || lpad(CAST(created_month AS VARCHAR), 2, '0') AS month, CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM mart_complaint_trends WHERE borough IS NOT NULL GROUP BY borough, created_year, created_month
