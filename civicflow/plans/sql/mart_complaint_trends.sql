WITH {{silver}},
{{gold}}
SELECT * FROM mart_complaint_trends
