-- Kaplan-Meier estimate of the time to close, per borough and complaint category.
WITH {{silver}},
{{gold}},
requests AS (
  SELECT borough, complaint_category, coalesce(closed_date < TIMESTAMP '2026-07-03 00:00:00', false) AS closed,
         CASE WHEN closed_date < TIMESTAMP '2026-07-03 00:00:00' THEN response_hours
              ELSE ((epoch_us(TIMESTAMP '2026-07-03 00:00:00') - epoch_us(created_date)) // 1000000) / 3600.0 END AS hours
  FROM silver JOIN dim_complaint_type USING (complaint_type)
  WHERE borough IS NOT NULL AND created_date < TIMESTAMP '2026-07-03 00:00:00'
),
totals AS (SELECT borough, complaint_category, count(*) AS requests, count(*) FILTER (WHERE closed) AS closed_requests FROM requests GROUP BY ALL),
steps AS (
  SELECT d.borough, d.complaint_category, d.hours, 1 - d.n / count(*) AS stays
  FROM (SELECT borough, complaint_category, hours, count(*) AS n FROM requests WHERE closed GROUP BY ALL) d
  JOIN requests r ON r.borough = d.borough AND r.complaint_category = d.complaint_category AND r.hours >= d.hours
  GROUP BY d.borough, d.complaint_category, d.hours, d.n
),
curve AS (SELECT *, product(stays) OVER (PARTITION BY borough, complaint_category ORDER BY hours) AS still_open FROM steps)
SELECT t.borough, t.complaint_category, t.requests, t.closed_requests,
       100 * (1 - coalesce(min(still_open) FILTER (WHERE hours <= 24), 1)) AS closed_1_day_pct,
       100 * (1 - coalesce(min(still_open) FILTER (WHERE hours <= 72), 1)) AS closed_3_days_pct,
       100 * (1 - coalesce(min(still_open) FILTER (WHERE hours <= 168), 1)) AS closed_1_week_pct,
       100 * (1 - coalesce(min(still_open) FILTER (WHERE hours <= 720), 1)) AS closed_1_month_pct,
       min(hours) FILTER (WHERE still_open <= 0.5 + 1e-9) AS median_hours
FROM totals t LEFT JOIN curve c USING (borough, complaint_category)
GROUP BY ALL
