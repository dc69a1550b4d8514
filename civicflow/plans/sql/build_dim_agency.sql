WITH {{silver}},
{{gold}}
SELECT * FROM dim_agency
