WITH {{silver}},
{{gold}}
SELECT agency, agency_category, median_response_hours, p95_response_hours FROM dim_agency
WHERE median_response_hours IS NOT NULL ORDER BY median_response_hours ASC, agency ASC LIMIT 20
