"""Column lists and Spark schemas of every layer.

Bronze keeps the 39 request fields of the open-data feed plus two load columns.
Silver adds 14 derived columns, the fact reshapes Silver into the Gold star
schema. Column order here is the order every job writes and returns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 request fields of the feed, in feed order.
REQUEST_FIELDS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "location_type", "incident_zip",
    "incident_address", "street_name", "cross_street_1", "cross_street_2", "city",
    "landmark", "facility_type", "status", "due_date", "resolution_description",
    "resolution_action_updated_date", "community_board", "bbl", "borough",
    "x_coordinate_state_plane", "y_coordinate_state_plane", "open_data_channel_type",
    "park_facility_name", "park_borough", "vehicle_type", "taxi_company_borough",
    "taxi_pick_up_location", "bridge_highway_name", "bridge_highway_direction",
    "road_ramp", "bridge_highway_segment", "latitude", "longitude",
    "council_district", "police_precinct",
]

TIMESTAMP_FIELDS = ["created_date", "closed_date", "due_date", "resolution_action_updated_date"]
INTEGER_FIELDS = ["council_district", "police_precinct"]
DOUBLE_FIELDS = ["latitude", "longitude"]

LOAD_STAMP = "_pipeline_loaded_at"
LOAD_ID = "_dlt_load_id"
ROW_ID = "_dlt_id"

BRONZE_COLUMNS = REQUEST_FIELDS + [LOAD_STAMP, LOAD_ID]


def _field_type(name: str) -> T.DataType:
    if name in TIMESTAMP_FIELDS:
        return T.TimestampType()
    if name in INTEGER_FIELDS:
        return T.LongType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    return T.StringType()


BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, _field_type(c)) for c in REQUEST_FIELDS]
    + [T.StructField(LOAD_STAMP, T.TimestampType()), T.StructField(LOAD_ID, T.StringType())]
)

# Columns the cleaner derives, in Silver order.
SILVER_DERIVED = [
    ("response_hours", T.DoubleType()),
    ("created_year", T.IntegerType()),
    ("created_month", T.IntegerType()),
    ("created_day", T.IntegerType()),
    ("created_hour", T.IntegerType()),
    ("created_dow", T.IntegerType()),
    ("is_weekend", T.BooleanType()),
    ("is_after_hours", T.BooleanType()),
    ("has_valid_geo", T.BooleanType()),
    ("is_open_ticket", T.BooleanType()),
    ("has_unknown_borough", T.BooleanType()),
    ("has_null_complaint_type", T.BooleanType()),
    ("has_negative_response_time", T.BooleanType()),
    ("_silver_cleaned_at", T.TimestampType()),
]

SILVER_COLUMNS = BRONZE_COLUMNS + [n for n, _ in SILVER_DERIVED]
SILVER_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields) + [T.StructField(n, t) for n, t in SILVER_DERIVED]
)

# Silver columns the Gold models read: Silver without the cross streets, landmark,
# borough-block-lot, state-plane coordinates and the seven transport columns.
STAGING_DROPPED = [
    "cross_street_1", "cross_street_2", "landmark", "bbl", "x_coordinate_state_plane",
    "y_coordinate_state_plane", "vehicle_type", "taxi_company_borough", "taxi_pick_up_location",
    "bridge_highway_name", "bridge_highway_direction", "road_ramp", "bridge_highway_segment",
]

# Silver and the fact are laid out by creation month.
MONTH_PARTITION = ["created_year", "created_month"]

STAGING_COLUMNS = [c for c in SILVER_COLUMNS if c not in STAGING_DROPPED]

FACT_COLUMNS = [
    "fact_key", "complaint_type_key", "agency_key", "location_key", "unique_key",
    "created_date", "closed_date", "due_date", "created_year", "created_month",
    "created_day", "created_hour", "created_dow", "is_weekend", "is_after_hours",
    "response_hours", "response_time_bucket", "status", "is_open_ticket",
    "open_data_channel_type", "borough", "community_board", "council_district",
    "police_precinct", "incident_zip", "latitude", "longitude", "has_valid_geo",
    "has_unknown_borough", "has_null_complaint_type", "has_negative_response_time",
    "_pipeline_loaded_at", "_silver_cleaned_at", "_gold_refreshed_at",
]


def silver_type(name: str) -> T.DataType:
    return SILVER_SCHEMA[name].dataType


FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FACT_COLUMNS[:4]]
    + [T.StructField(c, silver_type(c)) for c in FACT_COLUMNS[4:16]]
    + [T.StructField("response_time_bucket", T.StringType())]
    + [T.StructField(c, silver_type(c)) for c in FACT_COLUMNS[17:33]]
    + [T.StructField("_gold_refreshed_at", T.TimestampType())]
)
