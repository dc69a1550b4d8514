-- Closed requests and the others on the same problem created within 720 hours of the closing.
WITH {{silver}},
problems AS (
  SELECT *, upper(regexp_replace(street_name, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS street
  FROM silver WHERE complaint_type IS NOT NULL AND borough IS NOT NULL AND street_name IS NOT NULL
)
SELECT r.unique_key, r.agency, r.complaint_type, r.borough, r.street_name, r.closed_date, count(*) AS returns,
       first(o.unique_key ORDER BY o.created_date, o.unique_key) AS next_unique_key, min(o.created_date) AS next_created_date
FROM problems r JOIN problems o
  ON o.complaint_type = r.complaint_type AND o.borough = r.borough AND o.street = r.street AND o.unique_key <> r.unique_key
 AND o.created_date >= r.closed_date AND o.created_date <= r.closed_date + INTERVAL 720 HOURS
WHERE r.closed_date < TIMESTAMP '2026-07-03 00:00:00'
GROUP BY ALL
