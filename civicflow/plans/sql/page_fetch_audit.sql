WITH {{pages}},
per_page AS (
  SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE http_status <> 200) AS failed_pages,
         count(*) FILTER (WHERE http_status = 200 AND NOT (json_valid(payload)
                          AND json_type(CAST(payload AS JSON)) = 'ARRAY')) AS truncated_pages
  FROM api_pages GROUP BY run_id
),
per_run AS (
  SELECT run_id, count(*) AS records, count(DISTINCT unique_key_text) AS distinct_keys,
         min(created_date) AS min_created, max(created_date) AS max_created
  FROM (SELECT d.run_id, r.t_unique_key AS unique_key_text, d.created_date
        FROM records r JOIN decoded d USING (page_id, record_index))
  GROUP BY run_id
)
SELECT p.run_id, g.job_name, g.status, p.pages, p.failed_pages, p.truncated_pages,
       coalesce(r.records, 0) AS records, coalesce(r.distinct_keys, 0) AS distinct_keys, r.min_created, r.max_created
FROM per_page p LEFT JOIN per_run r USING (run_id) LEFT JOIN ingest_runs g ON g.run_id = p.run_id
