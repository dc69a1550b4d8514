WITH {{silver}},
{{gold}}
SELECT format('{:,}', count(*)) AS total_requests,
       format('{:,}', count(*) FILTER (WHERE is_open_ticket)) AS open_tickets,
       format('{:.1f}', round(CAST(sum(round(response_hours * 3600)) AS DOUBLE) / CAST(nullif(count(response_hours), 0) * 3600 AS DOUBLE), 1)) || 'h' AS avg_response_hours,
       format('{:.1f}', round(100.0 * count(*) FILTER (WHERE status = 'CLOSED') / count(*), 1)) || '%' AS closure_rate
FROM fact
