WITH {{silver}},
{{gold}}
SELECT CAST(min(created_date) AS DATE) AS data_from, CAST(max(created_date) AS DATE) AS data_through,
       max(_gold_refreshed_at) AS last_refresh, count(*) AS total_fact_rows
FROM fact
