WITH {{silver}},
{{gold}},
c AS (
  SELECT 'mart_response_time_by_borough' AS mart, (SELECT count(*) FROM mart_response_time_by_borough) AS rows
  UNION ALL SELECT 'mart_complaint_trends', (SELECT count(*) FROM mart_complaint_trends)
  UNION ALL SELECT 'mart_agency_performance', (SELECT count(*) FROM mart_agency_performance)
  UNION ALL SELECT 'mart_seasonal_patterns', (SELECT count(*) FROM mart_seasonal_patterns)
)
SELECT mart, rows, rows > 0 AS success FROM c
