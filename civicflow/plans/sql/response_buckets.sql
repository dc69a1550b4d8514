WITH {{silver}},
{{gold}}
SELECT response_time_bucket, count(*) AS requests,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM fact WHERE response_time_bucket IS NOT NULL GROUP BY response_time_bucket
ORDER BY list_position(['SAME_DAY', 'WITHIN_3_DAYS', 'WITHIN_1_WEEK', 'WITHIN_1_MONTH', 'OVER_1_MONTH'], response_time_bucket)
