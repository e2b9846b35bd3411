"""Defaults and connector profiles shared by every job."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Run time used when a caller gives none.
DEFAULT_RUN_AT = dt.datetime(2026, 6, 30, 3, 0, 0, tzinfo=UTC)

# Run time of reports and fetches when a caller gives none.
REPORT_AT = dt.datetime(2026, 6, 1, 3, 0, 0, tzinfo=UTC)

# Start instant of a point that has no cursor, for every connector.
DEFAULT_START = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=UTC)

# Workbooks read by file-backed points that name none.
DEFAULT_EXPORT_FILE = "data/exports/export_default.xlsx"
DEFAULT_DECLARATION_FILE = "data/declarations/declaration_default.xlsx"

# First day of the daily schedule, and the hour of day the sync runs.
FIRST_RUN_DAY = dt.date(2026, 1, 3)
RUN_HOUR = 3

# Attempts of a scheduled run, and the seconds before the second; each later wait is twice as long.
RUN_ATTEMPTS = 3
RETRY_SECONDS = 5

# Registered connector keys.
METER_EXPORT = "aquasys"
VOLUME_DECLARATION = "template_file"
STATION_CONSUMPTION = "willie"
SENSOR_STREAM = "orange_live_objects"
CONNECTORS = (METER_EXPORT, VOLUME_DECLARATION, STATION_CONSUMPTION, SENSOR_STREAM)
FILE_CONNECTORS = (METER_EXPORT, VOLUME_DECLARATION)
API_CONNECTORS = (STATION_CONSUMPTION, SENSOR_STREAM)

# Metric types and granularity labels as the receiving platform spells them.
INDEX = "index"
VOLUME = "volume_preleve"
GRANULARITIES = ("15_minutes", "1 hour", "1 day", "1 week", "1 month", "1 year")
UNIT = "m3"

# Connector profiles: metric, granularity label, source type.
PROFILES = {
    METER_EXPORT: ("index or volume", "1 day", "BATCH"),
    VOLUME_DECLARATION: (VOLUME, "1 day", "BATCH"),
    STATION_CONSUMPTION: (VOLUME, "1 hour", "API"),
    SENSOR_STREAM: (INDEX, "15_minutes", "API"),
}

# Sheet names of the two workbook layouts.
EXPORT_SHEET = "Export"
DECLARATION_SHEET = "declaration_de_volume"

# Station API resolution for each granularity; 15 minutes has none.
STATION_RESOLUTIONS = {
    "1 hour": "hour",
    "1 day": "day",
    "1 week": "week",
    "1 month": "month",
    "1 year": "year",
}

# Request limit of the sensor message API.
SENSOR_ROW_LIMIT = 500
# Channel of the sensor payload that carries the meter index.
SENSOR_CHANNEL = "1"

# API endpoint paths recorded in payload metadata; hosts are the caller's.
STATION_ENDPOINT = "/v1/stations/consumption"
SENSOR_ENDPOINT = "/api/v0/data/streams"
