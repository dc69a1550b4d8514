WITH {{silver}},
{{gold}}
SELECT * FROM mart_response_time_by_borough
