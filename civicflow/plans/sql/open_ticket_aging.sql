WITH {{silver}},
{{gold}},
aged AS (
  SELECT d.agency, CAST(floor((epoch_us(TIMESTAMP '2026-07-03 00:00:00') - epoch_us(f.created_date)) / 86400000000) AS BIGINT) AS age
  FROM fact f JOIN dim_agency d USING (agency_key)
  WHERE f.is_open_ticket AND f.created_date <= TIMESTAMP '2026-07-03 00:00:00'
)
SELECT agency, count(*) AS open_tickets,
       count(*) FILTER (WHERE age BETWEEN 0 AND 7) AS open_0_7_days,
       count(*) FILTER (WHERE age BETWEEN 8 AND 30) AS open_8_30_days,
       count(*) FILTER (WHERE age BETWEEN 31 AND 90) AS open_31_90_days,
       count(*) FILTER (WHERE age >= 91) AS open_over_90_days,
       max(age) AS oldest_open_days
FROM aged GROUP BY agency
