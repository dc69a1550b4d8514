WITH {{silver}},
{{gold}},
y AS (SELECT max(created_year) AS latest FROM mart_complaint_trends),
g AS (
  SELECT complaint_category,
         CAST(coalesce(sum(total_requests) FILTER (WHERE created_year = (SELECT latest FROM y)), 0) AS BIGINT) AS cur,
         CAST(coalesce(sum(total_requests) FILTER (WHERE created_year = (SELECT latest FROM y) - 1), 0) AS BIGINT) AS prior
  FROM mart_complaint_trends GROUP BY complaint_category
)
SELECT complaint_category, cur AS current_year_total, prior AS prior_year_total,
       round(100.0 * (cur - prior) / nullif(prior, 0), 1) AS yoy_change_pct
FROM g
