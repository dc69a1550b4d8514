WITH {{silver}},
{{gold}}
SELECT borough, complaint_category, CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM mart_complaint_trends WHERE borough IS NOT NULL GROUP BY borough, complaint_category
