WITH {{silver}},
{{gold}}
SELECT * FROM dim_complaint_type
