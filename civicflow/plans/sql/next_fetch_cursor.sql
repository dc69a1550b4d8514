-- Committed cursor of the daily job minus one hour; runs stopped after the committed one.
WITH daily AS (SELECT * FROM ingest_runs WHERE job_name = 'service_requests_daily'),
committed AS (
  SELECT max(started_at) FILTER (WHERE status = 'completed') AS committed_at,
         arg_max(run_id, (started_at, run_id)) FILTER (WHERE status = 'completed') AS run_id,
         max(cursor_end) FILTER (WHERE status = 'completed') AS last_cursor
  FROM daily
)
SELECT c.run_id AS last_completed_run_id, timezone('UTC', c.last_cursor) AS last_cursor,
       coalesce(timezone('UTC', c.last_cursor) - INTERVAL 3600 SECOND, TIMESTAMP '2020-01-01 00:00:00') AS fetch_from,
       (SELECT count(*) FROM daily d
        WHERE d.status <> 'completed' AND (c.committed_at IS NULL OR d.started_at > c.committed_at)) AS stopped_runs
FROM committed c
