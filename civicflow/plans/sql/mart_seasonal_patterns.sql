WITH {{silver}},
{{gold}}
SELECT * FROM mart_seasonal_patterns
