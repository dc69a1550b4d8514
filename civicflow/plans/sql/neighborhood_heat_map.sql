WITH {{silver}},
g AS (
  SELECT borough, community_board, council_district, count(*) AS total_requests,
         count(*) FILTER (WHERE is_open_ticket) AS open_requests,
         round(CAST(sum(round(response_hours * 3600)) AS DOUBLE) / CAST(count(response_hours) * 3600 AS DOUBLE), 1) AS avg_response_hours
  FROM silver WHERE borough IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, round(100.0 * total_requests / sum(total_requests) OVER (PARTITION BY borough), 2) AS pct_of_borough FROM g
