WITH {{silver}},
{{gold}}
SELECT complaint_category, CAST(sum(weekend_requests) AS BIGINT) AS weekend_total,
       CAST(sum(total_requests) - sum(weekend_requests) AS BIGINT) AS weekday_total,
       round(100.0 * sum(weekend_requests) / nullif(sum(total_requests), 0), 1) AS weekend_pct
FROM mart_complaint_trends GROUP BY complaint_category
