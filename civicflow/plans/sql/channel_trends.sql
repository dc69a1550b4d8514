WITH {{silver}},
{{gold}}
SELECT CAST(created_year AS VARCHAR) || '-' || lpad(CAST(created_month AS VARCHAR), 2, '0') AS month, CAST(sum(phone_requests) AS BIGINT) AS phone, CAST(sum(online_requests) AS BIGINT) AS online,
       CAST(sum(mobile_requests) AS BIGINT) AS mobile
FROM mart_complaint_trends GROUP BY created_year, created_month
