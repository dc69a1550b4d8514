WITH {{silver}},
{{gold}},
orphans AS (
  SELECT 'dim_complaint_type' AS dimension,
         count(*) FILTER (WHERE complaint_type_key NOT IN (SELECT complaint_type_key FROM dim_complaint_type)) AS orphan_rows
  FROM fact
  UNION ALL
  SELECT 'dim_agency', count(*) FILTER (WHERE agency_key NOT IN (SELECT agency_key FROM dim_agency)) FROM fact
  UNION ALL
  SELECT 'dim_location', count(*) FILTER (WHERE location_key NOT IN (SELECT location_key FROM dim_location)) FROM fact
)
SELECT dimension, (SELECT count(*) FROM fact) AS fact_rows, orphan_rows, orphan_rows = 0 AS success FROM orphans
