"""Business rules and thresholds of the service-request pipeline.

Every operator takes its vocabulary and thresholds as arguments; the values
below are the defaults. At run time the vocabularies are read from the
`code_lookups` table (see `civicflow.sources.lookups`), so the maps here only
serve callers without such a table, and unit tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Reference time of the shipped sample tables; jobs accept any other as_of.
DEFAULT_AS_OF = dt.datetime(2026, 7, 3, 0, 0, 0)
# First creation time the incremental fetch starts from when no run has committed.
INITIAL_FETCH_FROM = dt.datetime(2020, 1, 1, 0, 0, 0)

# Upper-cased spelling -> canonical complaint type.
COMPLAINT_ALIASES = {
    "HEATING": "HEAT/HOT WATER",
    "NOISE RESIDENTIAL": "NOISE - RESIDENTIAL",
    "NOISE-RESIDENTIAL": "NOISE - RESIDENTIAL",
    "NOISE-STREET/SIDEWALK": "NOISE - STREET/SIDEWALK",
}

# Upper-cased spelling -> canonical status.
STATUS_ALIASES = {
    "IN PROGRESS": "IN_PROGRESS",
    "IN-PROGRESS": "IN_PROGRESS",
    "STARTED": "IN_PROGRESS",
    "EMAIL SENT": "EMAIL_SENT",
    "MORE INFORMATION REQUESTED": "MORE_INFO_REQUESTED",
}

# Canonical statuses.
VALID_STATUSES = (
    "OPEN", "CLOSED", "IN_PROGRESS", "ASSIGNED", "PENDING", "EMAIL_SENT",
    "MORE_INFO_REQUESTED", "DRAFT",
)

# The five boroughs, upper case.
VALID_BOROUGHS = ("BROOKLYN", "QUEENS", "MANHATTAN", "BRONX", "STATEN ISLAND")

# Complaint keyword -> category, in match priority order; no match gives "Other".
COMPLAINT_KEYWORDS = (
    ("NOISE", "Noise"),
    ("HEAT", "Housing - Heat & Water"),
    ("HOT WATER", "Housing - Heat & Water"),
    ("RODENT", "Sanitation - Pests"),
    ("PEST", "Sanitation - Pests"),
    ("ILLEGAL PARKING", "Traffic & Parking"),
    ("BLOCKED DRIVEWAY", "Traffic & Parking"),
    ("STREET LIGHT", "Infrastructure - Streets"),
    ("TRAFFIC", "Infrastructure - Streets"),
    ("POTHOLE", "Infrastructure - Streets"),
    ("STREET CONDITION", "Infrastructure - Streets"),
    ("WATER MAIN", "Infrastructure - Water/Sewer"),
    ("SEWER", "Infrastructure - Water/Sewer"),
    ("WATER QUALITY", "Infrastructure - Water/Sewer"),
    ("TREE", "Parks & Trees"),
    ("PARK", "Parks & Trees"),
    ("GRAFFITI", "Sanitation - Cleanliness"),
    ("DIRTY", "Sanitation - Cleanliness"),
    ("SANITATION", "Sanitation - Cleanliness"),
    ("HOMELESS", "Social Services"),
    ("CONSTRUCTION", "Housing - Construction"),
    ("BUILDING", "Housing - Construction"),
    ("PLUMBING", "Housing - Construction"),
    ("AIR QUALITY", "Environment - Air Quality"),
    ("SMOKE", "Environment - Air Quality"),
    ("ANIMAL", "Animals"),
    ("DOG", "Animals"),
)

# Agency code -> agency category; other codes are "Other".
AGENCY_CATEGORIES = {
    "NYPD": "Public Safety",
    "FDNY": "Public Safety",
    "DOT": "Transportation",
    "MTA": "Transportation",
    "DEP": "Environmental",
    "DSNY": "Sanitation",
    "HPD": "Housing",
    "DOB": "Housing",
    "DPR": "Parks",
    "DOHMH": "Health",
    "HRA": "Social Services",
    "DHS": "Social Services",
    "DFTA": "Social Services",
    "DOE": "Education",
    "DCA": "Consumer Affairs",
}

# Columns stripped, blank runs collapsed and upper-cased.
UPPER_TEXT_COLUMNS = (
    "agency", "complaint_type", "descriptor", "borough", "status", "facility_type",
    "location_type", "open_data_channel_type", "park_borough",
)
# Columns only stripped.
STRIP_TEXT_COLUMNS = (
    "incident_address", "street_name", "cross_street_1", "cross_street_2", "city",
    "landmark", "resolution_description", "agency_name",
)

# Response-time buckets: (upper bound in hours, inclusive, label); above the last is OVER_1_MONTH.
RESPONSE_BUCKETS = (
    (24.0, "SAME_DAY"),
    (72.0, "WITHIN_3_DAYS"),
    (168.0, "WITHIN_1_WEEK"),
    (720.0, "WITHIN_1_MONTH"),
)
OVER_LAST_BUCKET = "OVER_1_MONTH"
BUCKET_ORDER = tuple(label for _, label in RESPONSE_BUCKETS) + (OVER_LAST_BUCKET,)

# Performance tiers on a rounded closure rate: (lower bound, tier); below the last is NEEDS_IMPROVEMENT.
PERFORMANCE_TIERS = ((95.0, "EXCELLENT"), (85.0, "GOOD"), (70.0, "FAIR"))
LOWEST_TIER = "NEEDS_IMPROVEMENT"

SEASON_ORDER = ("Spring", "Summer", "Fall", "Winter")


@dataclass(frozen=True)
class BusinessRules:
    """Vocabularies and thresholds used by cleaning, Gold models and reports.

    Code maps are dictionaries or tables (source_value, target_value); the valid
    statuses and boroughs are maps whose sources are the allowed values.
    """

    complaint_aliases: dict | DataFrame = field(default_factory=lambda: dict(COMPLAINT_ALIASES))
    status_aliases: dict | DataFrame = field(default_factory=lambda: dict(STATUS_ALIASES))
    valid_statuses: dict | DataFrame = field(default_factory=lambda: {s: s for s in VALID_STATUSES})
    valid_boroughs: dict | DataFrame = field(default_factory=lambda: {b: b for b in VALID_BOROUGHS})
    complaint_keywords: tuple = COMPLAINT_KEYWORDS
    agency_categories: dict | DataFrame = field(default_factory=lambda: dict(AGENCY_CATEGORIES))
    upper_text_columns: tuple = UPPER_TEXT_COLUMNS
    strip_text_columns: tuple = STRIP_TEXT_COLUMNS
    # Bounding box of valid coordinates.
    lat_range: tuple = (40.4, 40.95)
    lon_range: tuple = (-74.3, -73.7)
    # Office hours: created at or after start and before end is in hours.
    office_hours: tuple = (8, 18)
    weekend_from_dow: int = 5
    sla_hours: float = 72.0
    same_day_hours: float = 24.0
    high_volume_quantile: float = 0.9
    lookback_days: int = 3
    late_allowance_seconds: int = 3600
