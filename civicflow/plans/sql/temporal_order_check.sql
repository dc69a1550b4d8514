WITH {{silver}},
counts AS (
  SELECT 'bronze' AS layer,
         count(*) FILTER (WHERE created_date IS NOT NULL AND closed_date IS NOT NULL) AS checked,
         count(*) FILTER (WHERE closed_date < created_date) AS violations
  FROM request_history
  UNION ALL
  SELECT 'silver', count(*) FILTER (WHERE created_date IS NOT NULL AND closed_date IS NOT NULL),
         count(*) FILTER (WHERE closed_date < created_date)
  FROM silver
)
SELECT layer, checked, violations, violations = 0 AS success FROM counts
