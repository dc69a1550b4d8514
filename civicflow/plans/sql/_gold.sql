-- Gold: the fact, the three dimensions and the four marts over `silver`.
fact AS (
  SELECT md5(coalesce(unique_key, '_dbt_utils_surrogate_key_null_')) AS fact_key,
         md5(coalesce(complaint_type, '_dbt_utils_surrogate_key_null_')) AS complaint_type_key,
         md5(coalesce(agency, '_dbt_utils_surrogate_key_null_')) AS agency_key,
         md5(coalesce(borough, '_dbt_utils_surrogate_key_null_') || '-'
             || coalesce(community_board, '_dbt_utils_surrogate_key_null_')) AS location_key,
         unique_key, created_date, closed_date, due_date, created_year, created_month, created_day,
         created_hour, created_dow, is_weekend, is_after_hours, response_hours,
         CASE WHEN response_hours IS NULL THEN NULL
              WHEN response_hours <= 24 THEN 'SAME_DAY' WHEN response_hours <= 72 THEN 'WITHIN_3_DAYS'
              WHEN response_hours <= 168 THEN 'WITHIN_1_WEEK' WHEN response_hours <= 720 THEN 'WITHIN_1_MONTH'
              ELSE 'OVER_1_MONTH' END AS response_time_bucket,
         status, is_open_ticket, open_data_channel_type, borough, community_board, council_district,
         police_precinct, incident_zip, latitude, longitude, has_valid_geo, has_unknown_borough,
         has_null_complaint_type, has_negative_response_time, _pipeline_loaded_at, _silver_cleaned_at,
         TIMESTAMP '2026-07-03 00:00:00' AS _gold_refreshed_at
  FROM silver
),
ct_counts AS (
  SELECT complaint_type, count(*) AS total_requests FROM silver WHERE complaint_type IS NOT NULL GROUP BY 1
),
ct_category AS (
  SELECT c.complaint_type, first(k.target_value ORDER BY k.lookup_id) AS category
  FROM ct_counts c JOIN code_lookups k
    ON k.map_name = 'complaint_keyword' AND contains(lower(c.complaint_type), lower(k.source_value))
  GROUP BY 1
),
dim_complaint_type AS (
  SELECT md5(c.complaint_type) AS complaint_type_key, c.complaint_type,
         lower(c.complaint_type) AS complaint_type_display,
         coalesce(g.category, 'Other') AS complaint_category, c.total_requests,
         c.total_requests > (SELECT quantile_cont(total_requests, 0.9) FROM ct_counts) AS is_high_volume_type
  FROM ct_counts c LEFT JOIN ct_category g USING (complaint_type)
),
agency_names AS (
  SELECT agency, first(agency_name ORDER BY n DESC, agency_name ASC) AS top_name
  FROM (SELECT agency, agency_name, count(*) AS n FROM silver
        WHERE agency IS NOT NULL AND agency_name IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
),
agency_stats AS (
  SELECT agency, count(*) AS total_requests,
         round(100.0 * count(*) FILTER (WHERE status = 'CLOSED') / count(*), 1) AS closure_rate_pct,
         round(CAST(sum(round(response_hours * 3600)) AS DOUBLE) / CAST(count(response_hours) * 3600 AS DOUBLE), 1) AS avg_response_hours,
         round(quantile_cont(response_hours, 0.5), 1) AS median_response_hours,
         round(quantile_cont(response_hours, 0.95), 1) AS p95_response_hours
  FROM silver WHERE agency IS NOT NULL GROUP BY 1
),
dim_agency AS (
  SELECT md5(a.agency) AS agency_key, a.agency, coalesce(n.top_name, a.agency) AS agency_name,
         coalesce(k.target_value, 'Other') AS agency_category, a.total_requests, a.closure_rate_pct,
         a.avg_response_hours, a.median_response_hours, a.p95_response_hours,
         CASE WHEN a.closure_rate_pct >= 95 THEN 'EXCELLENT' WHEN a.closure_rate_pct >= 85 THEN 'GOOD'
              WHEN a.closure_rate_pct >= 70 THEN 'FAIR' ELSE 'NEEDS_IMPROVEMENT' END AS performance_tier
  FROM agency_stats a LEFT JOIN agency_names n USING (agency)
  LEFT JOIN (SELECT source_value, target_value FROM code_lookups WHERE map_name = 'agency_category') k
         ON k.source_value = a.agency
),
loc_top AS (
  SELECT borough, community_board, first(complaint_type ORDER BY n DESC, complaint_type ASC) AS top_type
  FROM (SELECT borough, community_board, complaint_type, count(*) AS n FROM silver
        WHERE borough IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY 1, 2
),
dim_location AS (
  SELECT md5(s.borough || '-' || coalesce(s.community_board, '_dbt_utils_surrogate_key_null_')) AS location_key,
         s.borough, s.community_board,
         CAST(nullif(regexp_extract(s.community_board, '^\d+', 0), '') AS INTEGER) AS cb_number,
         count(*) AS total_requests, count(DISTINCT s.complaint_type) AS unique_complaint_types,
         round(CAST(sum(round(s.response_hours * 3600)) AS DOUBLE) / CAST(count(s.response_hours) * 3600 AS DOUBLE), 1) AS avg_response_hours,
         round(100.0 * count(*) FILTER (WHERE s.is_open_ticket) / count(*), 1) AS open_ticket_rate_pct,
         any_value(t.top_type) AS top_complaint_type,
         round(quantile_cont(s.latitude, 0.5) FILTER (WHERE s.has_valid_geo), 6) AS centroid_lat,
         round(quantile_cont(s.longitude, 0.5) FILTER (WHERE s.has_valid_geo), 6) AS centroid_lon,
         TIMESTAMP '2026-07-03 00:00:00' AS _refreshed_at
  FROM silver s LEFT JOIN loc_top t
    ON t.borough = s.borough AND t.community_board IS NOT DISTINCT FROM s.community_board
  WHERE s.borough IS NOT NULL
  GROUP BY s.borough, s.community_board
),
fact_cat AS (
  SELECT f.*, d.complaint_category FROM fact f JOIN dim_complaint_type d USING (complaint_type_key)
),
mart_response_time_by_borough AS (
  SELECT md5(CAST(created_year AS VARCHAR) || '-' || CAST(created_month AS VARCHAR) || '-' || borough
             || '-' || complaint_category) AS surrogate_key,
         created_year, created_month, borough, complaint_category,
         count(*) AS total_closed_requests,
         round(CAST(sum(round(response_hours * 3600)) AS DOUBLE) / CAST(count(response_hours) * 3600 AS DOUBLE), 2) AS avg_response_hours,
         round(quantile_cont(response_hours, 0.5), 2) AS median_response_hours,
         round(quantile_cont(response_hours, 0.25), 2) AS p25_response_hours,
         round(quantile_cont(response_hours, 0.75), 2) AS p75_response_hours,
         round(quantile_cont(response_hours, 0.95), 2) AS p95_response_hours,
         min(response_hours) AS min_response_hours, max(response_hours) AS max_response_hours,
         round(100.0 * count(*) FILTER (WHERE response_hours > 72) / count(*), 1) AS sla_breach_rate_pct,
         count(*) FILTER (WHERE response_time_bucket = 'SAME_DAY') AS bucket_same_day,
         count(*) FILTER (WHERE response_time_bucket = 'WITHIN_3_DAYS') AS bucket_3_days,
         count(*) FILTER (WHERE response_time_bucket = 'WITHIN_1_WEEK') AS bucket_1_week,
         count(*) FILTER (WHERE response_time_bucket = 'WITHIN_1_MONTH') AS bucket_1_month,
         count(*) FILTER (WHERE response_time_bucket = 'OVER_1_MONTH') AS bucket_over_1_month,
         TIMESTAMP '2026-07-03 00:00:00' AS _refreshed_at
  FROM fact_cat
  WHERE response_hours IS NOT NULL AND response_hours >= 0 AND borough IS NOT NULL
  GROUP BY created_year, created_month, borough, complaint_category
),
trend_counts AS (
  SELECT created_year, created_month, borough, complaint_category,
         count(*) AS total_requests, count(*) FILTER (WHERE is_open_ticket) AS open_requests,
         count(*) FILTER (WHERE NOT is_open_ticket) AS closed_requests,
         count(*) FILTER (WHERE is_weekend) AS weekend_requests,
         count(*) FILTER (WHERE is_after_hours) AS after_hours_requests,
         count(*) FILTER (WHERE open_data_channel_type = 'PHONE') AS phone_requests,
         count(*) FILTER (WHERE open_data_channel_type = 'ONLINE') AS online_requests,
         count(*) FILTER (WHERE open_data_channel_type = 'MOBILE') AS mobile_requests
  FROM fact_cat WHERE borough IS NOT NULL
  GROUP BY created_year, created_month, borough, complaint_category
),
mart_complaint_trends AS (
  SELECT md5(CAST(created_year AS VARCHAR) || '-' || CAST(created_month AS VARCHAR) || '-' || borough
             || '-' || complaint_category) AS surrogate_key,
         created_year, created_month, borough, complaint_category, total_requests, open_requests,
         closed_requests, weekend_requests, after_hours_requests, phone_requests, online_requests,
         mobile_requests,
         round(100.0 * (total_requests - lag(total_requests, 1) OVER w) / lag(total_requests, 1) OVER w, 1)
           AS mom_change_pct,
         round(100.0 * (total_requests - lag(total_requests, 12) OVER w) / lag(total_requests, 12) OVER w, 1)
           AS yoy_change_pct,
         round(100.0 * open_requests / total_requests, 1) AS open_rate_pct,
         round(avg(total_requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 1) AS rolling_3m_avg,
         TIMESTAMP '2026-07-03 00:00:00' AS _refreshed_at
  FROM trend_counts
  WINDOW w AS (PARTITION BY borough, complaint_category ORDER BY created_year, created_month)
),
fact_agency AS (
  SELECT f.*, d.agency, d.agency_name, d.agency_category FROM fact f JOIN dim_agency d USING (agency_key)
),
agency_months AS (
  SELECT created_year, created_month, agency_key, agency, agency_name, agency_category,
         count(*) AS total_requests, count(*) FILTER (WHERE is_open_ticket) AS open_requests,
         count(*) FILTER (WHERE NOT is_open_ticket) AS closed_requests,
         count(*) FILTER (WHERE is_open_ticket AND due_date < TIMESTAMP '2026-07-03 00:00:00') AS overdue_requests,
         round(CAST(sum(round(response_hours * 3600)) FILTER (WHERE NOT is_open_ticket) AS DOUBLE) / CAST(count(response_hours) FILTER (WHERE NOT is_open_ticket) * 3600 AS DOUBLE), 1) AS avg_response_hours,
         round(quantile_cont(response_hours, 0.5) FILTER (WHERE NOT is_open_ticket), 1) AS median_response_hours,
         round(quantile_cont(response_hours, 0.95) FILTER (WHERE NOT is_open_ticket), 1) AS p95_response_hours
  FROM fact_agency
  GROUP BY created_year, created_month, agency_key, agency, agency_name, agency_category
),
mart_agency_performance AS (
  SELECT md5(CAST(created_year AS VARCHAR) || '-' || CAST(created_month AS VARCHAR) || '-' || agency) AS surrogate_key,
         created_year, created_month, agency_key, agency, agency_name, agency_category, total_requests,
         open_requests, closed_requests, overdue_requests, avg_response_hours, median_response_hours,
         p95_response_hours,
         round(100.0 * closed_requests / total_requests, 1) AS closure_rate_pct,
         round(100.0 * overdue_requests / nullif(open_requests, 0), 1) AS overdue_rate_pct,
         round(100.0 * (total_requests - lag(total_requests) OVER w) / nullif(lag(total_requests) OVER w, 0), 1)
           AS mom_volume_change_pct,
         CASE WHEN round(100.0 * closed_requests / total_requests, 1) >= 95 THEN 'EXCELLENT'
              WHEN round(100.0 * closed_requests / total_requests, 1) >= 85 THEN 'GOOD'
              WHEN round(100.0 * closed_requests / total_requests, 1) >= 70 THEN 'FAIR'
              ELSE 'NEEDS_IMPROVEMENT' END AS performance_tier,
         TIMESTAMP '2026-07-03 00:00:00' AS _refreshed_at
  FROM agency_months
  WINDOW w AS (PARTITION BY agency ORDER BY created_year, created_month)
),
seasonal_counts AS (
  SELECT complaint_category, created_hour, created_dow, created_month, count(*) AS total_requests
  FROM fact_cat GROUP BY 1, 2, 3, 4
),
mart_seasonal_patterns AS (
  SELECT md5(complaint_category || '-' || CAST(created_hour AS VARCHAR) || '-' || CAST(created_dow AS VARCHAR)
             || '-' || CAST(created_month AS VARCHAR)) AS surrogate_key,
         complaint_category, created_hour, created_dow, created_month,
         ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][created_dow + 1] AS day_name,
         ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
          'November', 'December'][created_month] AS month_name,
         CASE WHEN created_month IN (12, 1, 2) THEN 'Winter' WHEN created_month IN (3, 4, 5) THEN 'Spring'
              WHEN created_month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
         total_requests,
         round(100.0 * total_requests / sum(total_requests) OVER (PARTITION BY complaint_category), 3)
           AS pct_of_category,
         round(100.0 * total_requests / avg(total_requests) OVER (PARTITION BY complaint_category, created_dow), 1)
           AS hourly_index,
         TIMESTAMP '2026-07-03 00:00:00' AS _refreshed_at
  FROM seasonal_counts
)
