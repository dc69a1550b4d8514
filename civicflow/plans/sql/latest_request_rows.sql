-- Newest fetch per request; a NULL stamp ranks lowest; stamp ties go to the greatest row id.
SELECT * EXCLUDE (rn, _dlt_id) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_key
                               ORDER BY _pipeline_loaded_at DESC NULLS LAST, _dlt_id DESC) AS rn
  FROM request_history)
WHERE rn = 1
