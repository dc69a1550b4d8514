WITH {{silver}},
{{gold}}
SELECT season, complaint_category, CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM mart_seasonal_patterns GROUP BY season, complaint_category
ORDER BY list_position(['Spring', 'Summer', 'Fall', 'Winter'], season)
