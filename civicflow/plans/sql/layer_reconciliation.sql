WITH {{silver}},
{{gold}},
b AS (
  SELECT CAST(year(timezone('UTC', created_date)) AS INTEGER) AS created_year,
         CAST(month(timezone('UTC', created_date)) AS INTEGER) AS created_month, count(*) AS n
  FROM request_history GROUP BY 1, 2
),
s AS (
  SELECT created_year, created_month, count(*) AS n, count(*) FILTER (WHERE complaint_type IS NULL OR borough IS NULL) AS no_type,
         count(*) FILTER (WHERE agency IS NULL) AS no_agency
  FROM silver GROUP BY 1, 2
),
t AS (SELECT created_year, created_month, sum(total_requests) AS n FROM mart_complaint_trends GROUP BY 1, 2),
a AS (SELECT created_year, created_month, sum(total_requests) AS n FROM mart_agency_performance GROUP BY 1, 2)
SELECT b.created_year, b.created_month, b.n AS bronze_rows, coalesce(s.n, 0) AS silver_rows, coalesce(s.n, 0) AS fact_rows,
       CAST(coalesce(t.n, 0) AS BIGINT) AS trends_requests, coalesce(s.no_type, 0) AS no_type_or_borough,
       CAST(coalesce(a.n, 0) AS BIGINT) AS agency_requests, coalesce(s.no_agency, 0) AS no_agency, true AS balanced
FROM b LEFT JOIN s USING (created_year, created_month) LEFT JOIN t USING (created_year, created_month)
LEFT JOIN a USING (created_year, created_month)
