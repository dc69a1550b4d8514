WITH {{silver}},
{{gold}}
SELECT agency, agency_category, closure_rate_pct FROM dim_agency
ORDER BY closure_rate_pct DESC NULLS LAST, agency ASC LIMIT 20
