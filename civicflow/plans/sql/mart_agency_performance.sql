WITH {{silver}},
{{gold}}
SELECT * FROM mart_agency_performance
