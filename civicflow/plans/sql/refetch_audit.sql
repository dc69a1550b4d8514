-- Requests stored more than once; rows with the same row id are exact copies.
WITH rows_ AS (
  SELECT unique_key, _dlt_id, count(*) AS c, any_value(_pipeline_loaded_at) AS s, any_value(status) AS status
  FROM request_history GROUP BY 1, 2
),
per_key AS (
  SELECT unique_key, sum(c) AS fetches, count(*) AS distinct_rows,
         timezone('UTC', min(s)) AS first_loaded_at, timezone('UTC', max(s)) AS last_loaded_at,
         coalesce(sum(c) FILTER (WHERE s IS NULL), 0) AS null_stamps,
         count(DISTINCT status) AS status_values, max(s) AS top
  FROM rows_ GROUP BY 1
)
SELECT p.unique_key, CAST(p.fetches AS BIGINT) AS fetches, CAST(p.fetches - p.distinct_rows AS BIGINT) AS exact_copies,
       p.first_loaded_at, p.last_loaded_at, CAST(p.null_stamps AS BIGINT) AS null_stamps, p.status_values,
       (SELECT count(*) FROM rows_ r WHERE r.unique_key = p.unique_key AND r.s = p.top) > 1 AS tied_latest
FROM per_key p WHERE p.fetches > 1
