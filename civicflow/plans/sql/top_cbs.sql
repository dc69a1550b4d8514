WITH {{silver}},
{{gold}}
SELECT borough, community_board, total_requests, avg_response_hours, open_ticket_rate_pct, top_complaint_type
FROM dim_location WHERE borough IS NOT NULL
ORDER BY total_requests DESC, borough ASC, community_board ASC NULLS LAST LIMIT 20
