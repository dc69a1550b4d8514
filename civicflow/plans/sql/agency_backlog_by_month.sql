-- Requests opened and closed per agency and month, and those still open at its end.
WITH {{silver}},
requests AS (
  SELECT agency, created_date, closed_date FROM silver
  WHERE agency IS NOT NULL AND created_date < TIMESTAMP '2026-07-03 00:00:00'
),
firsts AS (SELECT agency, date_trunc('month', min(created_date)) AS first_month FROM requests GROUP BY agency),
months AS (
  SELECT agency, CAST(m AS TIMESTAMP) AS starts, least(CAST(m AS TIMESTAMP) + INTERVAL 1 MONTH, TIMESTAMP '2026-07-03 00:00:00') AS ends
  FROM firsts, LATERAL (SELECT unnest(generate_series(CAST(first_month AS TIMESTAMP), TIMESTAMP '2026-07-01 00:00:00', INTERVAL 1 MONTH)) AS m)
)
SELECT m.agency, year(m.starts) AS year, month(m.starts) AS month,
       count(*) FILTER (WHERE r.created_date >= m.starts AND r.created_date < m.ends) AS opened,
       count(*) FILTER (WHERE r.closed_date >= m.starts AND r.closed_date < m.ends) AS closed,
       count(*) FILTER (WHERE r.created_date < m.ends AND (r.closed_date IS NULL OR r.closed_date >= m.ends)) AS backlog
FROM months m JOIN requests r USING (agency)
GROUP BY m.agency, m.starts
