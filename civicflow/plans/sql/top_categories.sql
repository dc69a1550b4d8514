WITH {{silver}},
{{gold}}
SELECT complaint_category, CAST(sum(total_requests) AS BIGINT) AS total_requests,
       round(avg(total_requests), 0) AS avg_monthly_volume
FROM mart_complaint_trends
WHERE complaint_category IN (SELECT complaint_category FROM dim_complaint_type)
GROUP BY complaint_category ORDER BY total_requests DESC, complaint_category LIMIT 10
