WITH {{silver}},
{{gold}}
SELECT 'silver' AS table_name, (SELECT count(*) FROM silver) AS rows
UNION ALL SELECT 'fact_requests', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dim_complaint_type', (SELECT count(*) FROM dim_complaint_type)
UNION ALL SELECT 'dim_agency', (SELECT count(*) FROM dim_agency)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'mart_response_time_by_borough', (SELECT count(*) FROM mart_response_time_by_borough)
UNION ALL SELECT 'mart_complaint_trends', (SELECT count(*) FROM mart_complaint_trends)
UNION ALL SELECT 'mart_agency_performance', (SELECT count(*) FROM mart_agency_performance)
UNION ALL SELECT 'mart_seasonal_patterns', (SELECT count(*) FROM mart_seasonal_patterns)
