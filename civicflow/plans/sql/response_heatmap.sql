WITH {{silver}},
{{gold}}
SELECT borough, complaint_category, ((2 * sum(CAST(round(avg_response_hours * 1000) AS BIGINT)) + 100 * count(avg_response_hours)) // nullif(200 * count(avg_response_hours), 0)) / 10.0 AS avg_response_hours
FROM mart_response_time_by_borough WHERE borough IS NOT NULL GROUP BY borough, complaint_category
