WITH {{pages}},
entries AS (
  SELECT r.page_id, k.key AS field_name, json_type(json_extract(r.obj, '$."' || replace(k.key, '"', '\"') || '"')) AS kind
  FROM records r, unnest(json_keys(r.obj)) k(key)
)
SELECT field_name,
       CASE WHEN bool_or(kind = 'OBJECT') THEN 'object' WHEN bool_or(kind = 'ARRAY') THEN 'array' ELSE 'string' END
         AS value_kind,
       count(*) AS records, min(page_id) AS first_page_id
FROM entries
WHERE field_name NOT IN ('unique_key', 'created_date', 'closed_date', 'agency', 'agency_name', 'complaint_type', 'descriptor', 'location_type', 'incident_zip', 'incident_address', 'street_name', 'cross_street_1', 'cross_street_2', 'city', 'landmark', 'facility_type', 'status', 'due_date', 'resolution_description', 'resolution_action_updated_date', 'community_board', 'bbl', 'borough', 'x_coordinate_state_plane', 'y_coordinate_state_plane', 'open_data_channel_type', 'park_facility_name', 'park_borough', 'vehicle_type', 'taxi_company_borough', 'taxi_pick_up_location', 'bridge_highway_name', 'bridge_highway_direction', 'road_ramp', 'bridge_highway_segment', 'latitude', 'longitude', 'council_district', 'police_precinct')
GROUP BY field_name
