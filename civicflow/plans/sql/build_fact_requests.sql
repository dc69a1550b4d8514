WITH {{silver}},
{{gold}}
SELECT * FROM fact
