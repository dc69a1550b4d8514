-- Objects of usable pages (status 200, body a JSON array) with their 39 field texts.
usable AS (
  SELECT page_id, run_id, timezone('UTC', fetched_at) AS fetched_at, CAST(payload AS JSON) AS body
  FROM api_pages
  WHERE http_status = 200 AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'ARRAY'
),
objects AS (
  SELECT u.page_id, u.run_id, u.fetched_at, CAST(i AS BIGINT) AS record_index, json_extract(u.body, '$[' || i || ']') AS obj
  FROM usable u, range(CAST(json_array_length(u.body) AS BIGINT)) t(i)
),
records AS (
  SELECT page_id, run_id, fetched_at, record_index, obj,
         obj ->> 'unique_key' AS t_unique_key,
         obj ->> 'created_date' AS t_created_date,
         obj ->> 'closed_date' AS t_closed_date,
         obj ->> 'agency' AS t_agency,
         obj ->> 'agency_name' AS t_agency_name,
         obj ->> 'complaint_type' AS t_complaint_type,
         obj ->> 'descriptor' AS t_descriptor,
         obj ->> 'location_type' AS t_location_type,
         obj ->> 'incident_zip' AS t_incident_zip,
         obj ->> 'incident_address' AS t_incident_address,
         obj ->> 'street_name' AS t_street_name,
         obj ->> 'cross_street_1' AS t_cross_street_1,
         obj ->> 'cross_street_2' AS t_cross_street_2,
         obj ->> 'city' AS t_city,
         obj ->> 'landmark' AS t_landmark,
         obj ->> 'facility_type' AS t_facility_type,
         obj ->> 'status' AS t_status,
         obj ->> 'due_date' AS t_due_date,
         obj ->> 'resolution_description' AS t_resolution_description,
         obj ->> 'resolution_action_updated_date' AS t_resolution_action_updated_date,
         obj ->> 'community_board' AS t_community_board,
         obj ->> 'bbl' AS t_bbl,
         obj ->> 'borough' AS t_borough,
         obj ->> 'x_coordinate_state_plane' AS t_x_coordinate_state_plane,
         obj ->> 'y_coordinate_state_plane' AS t_y_coordinate_state_plane,
         obj ->> 'open_data_channel_type' AS t_open_data_channel_type,
         obj ->> 'park_facility_name' AS t_park_facility_name,
         obj ->> 'park_borough' AS t_park_borough,
         obj ->> 'vehicle_type' AS t_vehicle_type,
         obj ->> 'taxi_company_borough' AS t_taxi_company_borough,
         obj ->> 'taxi_pick_up_location' AS t_taxi_pick_up_location,
         obj ->> 'bridge_highway_name' AS t_bridge_highway_name,
         obj ->> 'bridge_highway_direction' AS t_bridge_highway_direction,
         obj ->> 'road_ramp' AS t_road_ramp,
         obj ->> 'bridge_highway_segment' AS t_bridge_highway_segment,
         obj ->> 'latitude' AS t_latitude,
         obj ->> 'longitude' AS t_longitude,
         obj ->> 'council_district' AS t_council_district,
         obj ->> 'police_precinct' AS t_police_precinct
  FROM objects WHERE json_type(obj) = 'OBJECT'
),
decoded AS (
  SELECT r.page_id, r.run_id, r.record_index, r.obj,
         t_unique_key AS unique_key,
         CASE WHEN regexp_matches(t_created_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_strptime(regexp_extract(t_created_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 1) || ' ' || regexp_extract(t_created_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 2) || '.' || rpad(substr(regexp_extract(t_created_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 3), 2, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') END AS created_date,
         CASE WHEN regexp_matches(t_closed_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_strptime(regexp_extract(t_closed_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 1) || ' ' || regexp_extract(t_closed_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 2) || '.' || rpad(substr(regexp_extract(t_closed_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 3), 2, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') END AS closed_date,
         t_agency AS agency,
         t_agency_name AS agency_name,
         t_complaint_type AS complaint_type,
         t_descriptor AS descriptor,
         t_location_type AS location_type,
         t_incident_zip AS incident_zip,
         t_incident_address AS incident_address,
         t_street_name AS street_name,
         t_cross_street_1 AS cross_street_1,
         t_cross_street_2 AS cross_street_2,
         t_city AS city,
         t_landmark AS landmark,
         t_facility_type AS facility_type,
         t_status AS status,
         CASE WHEN regexp_matches(t_due_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_strptime(regexp_extract(t_due_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 1) || ' ' || regexp_extract(t_due_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 2) || '.' || rpad(substr(regexp_extract(t_due_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 3), 2, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') END AS due_date,
         t_resolution_description AS resolution_description,
         CASE WHEN regexp_matches(t_resolution_action_updated_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN try_strptime(regexp_extract(t_resolution_action_updated_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 1) || ' ' || regexp_extract(t_resolution_action_updated_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 2) || '.' || rpad(substr(regexp_extract(t_resolution_action_updated_date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$', 3), 2, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') END AS resolution_action_updated_date,
         t_community_board AS community_board,
         t_bbl AS bbl,
         t_borough AS borough,
         t_x_coordinate_state_plane AS x_coordinate_state_plane,
         t_y_coordinate_state_plane AS y_coordinate_state_plane,
         t_open_data_channel_type AS open_data_channel_type,
         t_park_facility_name AS park_facility_name,
         t_park_borough AS park_borough,
         t_vehicle_type AS vehicle_type,
         t_taxi_company_borough AS taxi_company_borough,
         t_taxi_pick_up_location AS taxi_pick_up_location,
         t_bridge_highway_name AS bridge_highway_name,
         t_bridge_highway_direction AS bridge_highway_direction,
         t_road_ramp AS road_ramp,
         t_bridge_highway_segment AS bridge_highway_segment,
         CASE WHEN regexp_matches(t_latitude, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(t_latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(t_longitude, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(t_longitude AS DOUBLE) END AS longitude,
         CASE WHEN regexp_matches(t_council_district, '^[+-]?\d+$') THEN TRY_CAST(t_council_district AS BIGINT) END AS council_district,
         CASE WHEN regexp_matches(t_police_precinct, '^[+-]?\d+$') THEN TRY_CAST(t_police_precinct AS BIGINT) END AS police_precinct,
         r.fetched_at AS _pipeline_loaded_at, g.load_id AS _dlt_load_id
  FROM records r LEFT JOIN ingest_runs g ON g.run_id = r.run_id
)
