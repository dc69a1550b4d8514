-- Silver rows: newest fetch per key (row id breaks stamp ties), text cleaned,
-- aliases applied, dates repaired, calendar parts, geo check and flags.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key
                               ORDER BY _pipeline_loaded_at DESC NULLS LAST, _dlt_id DESC) AS rn
  FROM request_history
),
latest AS (
  SELECT * EXCLUDE (rn, _dlt_id) REPLACE (
    timezone('UTC', created_date) AS created_date, timezone('UTC', closed_date) AS closed_date,
    timezone('UTC', due_date) AS due_date,
    timezone('UTC', resolution_action_updated_date) AS resolution_action_updated_date,
    timezone('UTC', _pipeline_loaded_at) AS _pipeline_loaded_at)
  FROM ranked WHERE rn = 1
),
texts AS (
  SELECT * REPLACE (
    nullif(upper(regexp_replace(regexp_replace(agency, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS agency,
    nullif(upper(regexp_replace(regexp_replace(complaint_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS complaint_type,
    nullif(upper(regexp_replace(regexp_replace(descriptor, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS descriptor,
    nullif(upper(regexp_replace(regexp_replace(borough, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS borough,
    nullif(upper(regexp_replace(regexp_replace(status, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS status,
    nullif(upper(regexp_replace(regexp_replace(facility_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS facility_type,
    nullif(upper(regexp_replace(regexp_replace(location_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS location_type,
    nullif(upper(regexp_replace(regexp_replace(open_data_channel_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS open_data_channel_type,
    nullif(upper(regexp_replace(regexp_replace(park_borough, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS park_borough,
    nullif(regexp_replace(incident_address, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS incident_address,
    nullif(regexp_replace(street_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS street_name,
    nullif(regexp_replace(cross_street_1, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS cross_street_1,
    nullif(regexp_replace(cross_street_2, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS cross_street_2,
    nullif(regexp_replace(city, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city,
    nullif(regexp_replace(landmark, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS landmark,
    nullif(regexp_replace(resolution_description, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS resolution_description,
    nullif(regexp_replace(agency_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS agency_name)
  FROM latest
),
mapped AS (
  SELECT t.* REPLACE (
    coalesce(ca.target_value, t.complaint_type) AS complaint_type,
    coalesce(sa.target_value, t.status) AS status,
    CASE WHEN t.borough IN (SELECT source_value FROM code_lookups WHERE map_name = 'borough_valid')
         THEN t.borough END AS borough),
    coalesce(t.closed_date < t.created_date, false) AS neg
  FROM texts t
  LEFT JOIN (SELECT source_value, target_value FROM code_lookups WHERE map_name = 'complaint_alias') ca
         ON ca.source_value = t.complaint_type
  LEFT JOIN (SELECT source_value, target_value FROM code_lookups WHERE map_name = 'status_alias') sa
         ON sa.source_value = t.status
),
geo AS (
  SELECT *, coalesce(latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.7, false) AS valid_geo,
         CASE WHEN neg THEN NULL ELSE closed_date END AS fixed_closed
  FROM mapped
),
silver AS (
  SELECT unique_key, created_date, fixed_closed AS closed_date, agency, agency_name, complaint_type, descriptor,
         location_type, incident_zip, incident_address, street_name, cross_street_1, cross_street_2, city,
         landmark, facility_type, status, due_date, resolution_description, resolution_action_updated_date,
         community_board, bbl, borough, x_coordinate_state_plane, y_coordinate_state_plane,
         open_data_channel_type, park_facility_name, park_borough, vehicle_type, taxi_company_borough,
         taxi_pick_up_location, bridge_highway_name, bridge_highway_direction, road_ramp,
         bridge_highway_segment,
         CASE WHEN valid_geo THEN latitude END AS latitude,
         CASE WHEN valid_geo THEN longitude END AS longitude,
         council_district, police_precinct, _pipeline_loaded_at, _dlt_load_id,
         ((epoch_us(fixed_closed) - epoch_us(created_date)) // 1000000) / 3600.0 AS response_hours,
         CAST(year(created_date) AS INTEGER) AS created_year,
         CAST(month(created_date) AS INTEGER) AS created_month,
         CAST(day(created_date) AS INTEGER) AS created_day,
         CAST(hour(created_date) AS INTEGER) AS created_hour,
         CAST(isodow(created_date) - 1 AS INTEGER) AS created_dow,
         isodow(created_date) - 1 >= 5 AS is_weekend,
         hour(created_date) < 8 OR hour(created_date) >= 18 AS is_after_hours,
         valid_geo AS has_valid_geo,
         fixed_closed IS NULL AS is_open_ticket,
         borough IS NULL AS has_unknown_borough,
         complaint_type IS NULL AS has_null_complaint_type,
         neg AS has_negative_response_time,
         TIMESTAMP '2026-07-03 00:00:00' AS _silver_cleaned_at
  FROM geo
)
