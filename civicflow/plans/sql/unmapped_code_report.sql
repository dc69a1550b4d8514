WITH {{silver}},
v AS (
  SELECT 'complaint_type' AS field_name, complaint_type AS field_value, created_date FROM silver
  UNION ALL SELECT 'agency', agency, created_date FROM silver
  UNION ALL SELECT 'status', status, created_date FROM silver
  UNION ALL SELECT 'borough', borough, created_date FROM texts
)
SELECT field_name, field_value, count(*) AS requests, min(created_date) AS first_created, max(created_date) AS last_created
FROM v
WHERE field_value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM code_lookups k
  WHERE (field_name = 'complaint_type' AND k.map_name = 'complaint_keyword' AND contains(lower(field_value), lower(k.source_value)))
     OR (field_name = 'agency' AND k.map_name = 'agency_category' AND k.source_value = field_value)
     OR (field_name = 'status' AND k.map_name = 'status_valid' AND k.source_value = field_value)
     OR (field_name = 'borough' AND k.map_name = 'borough_valid' AND k.source_value = field_value))
GROUP BY 1, 2
