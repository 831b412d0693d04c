"""Column layout of weather reports, raw feed lines and the station catalog.

A stored report has 35 columns: the station code, five integer time parts
(UTC, no zone), the reported position and the measurements. The raw feed
delivers the same content as text under shorter field names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Report columns in stored order, with their Spark types.
REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("station", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("hour", T.IntegerType()),
    ("minute", T.IntegerType()),
    ("longitude", T.FloatType()),
    ("latitude", T.FloatType()),
    ("temperature_fahrenheit", T.FloatType()),
    ("dew_point_temperature", T.FloatType()),
    ("relative_humidity", T.FloatType()),
    ("wind_direction", T.FloatType()),
    ("wind_speed", T.FloatType()),
    ("one_hour_precipitation", T.FloatType()),
    ("pressure_altimeter", T.FloatType()),
    ("sea_level_pressure", T.FloatType()),
    ("visibility", T.FloatType()),
    ("wind_gust", T.FloatType()),
    ("sky_cover_level_1", T.StringType()),
    ("sky_cover_level_2", T.StringType()),
    ("sky_cover_level_3", T.StringType()),
    ("sky_cover_level_4", T.StringType()),
    ("sky_altitude_level_1", T.FloatType()),
    ("sky_altitude_level_2", T.FloatType()),
    ("sky_altitude_level_3", T.FloatType()),
    ("sky_altitude_level_4", T.FloatType()),
    ("weather_codes", T.StringType()),
    ("ice_accretion_1h", T.FloatType()),
    ("ice_accretion_3h", T.FloatType()),
    ("ice_accretion_6h", T.FloatType()),
    ("peak_wind_gust", T.FloatType()),
    ("peak_wind_direction", T.FloatType()),
    ("peak_wind_time", T.StringType()),
    ("feel", T.FloatType()),
    ("metar", T.StringType()),
]

REPORT_COLUMNS: list[str] = [name for name, _ in REPORT_FIELDS]
TIME_COLUMNS: list[str] = ["year", "month", "day", "hour", "minute"]

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in REPORT_FIELDS]
)

# Numeric indicators a report can be asked about (the measurement columns
# that profiles and all-indicator statistics cover).
INDICATORS: list[str] = [
    "temperature_fahrenheit",
    "dew_point_temperature",
    "relative_humidity",
    "wind_direction",
    "wind_speed",
    "one_hour_precipitation",
    "pressure_altimeter",
    "sea_level_pressure",
    "visibility",
    "wind_gust",
    "feel",
]

# Every float report column except the position; any of them may be chosen
# as the indicator of a report or a map.
NUMERIC_REPORT_COLUMNS: list[str] = [
    name
    for name, dtype in REPORT_FIELDS
    if isinstance(dtype, T.FloatType) and name not in ("longitude", "latitude")
]

# Raw feed field -> report column. The feed's "valid" field carries the five
# time parts and is parsed separately.
FEED_TO_REPORT: list[tuple[str, str]] = [
    ("station", "station"),
    ("lon", "longitude"),
    ("lat", "latitude"),
    ("tmpf", "temperature_fahrenheit"),
    ("dwpf", "dew_point_temperature"),
    ("relh", "relative_humidity"),
    ("drct", "wind_direction"),
    ("sknt", "wind_speed"),
    ("p01i", "one_hour_precipitation"),
    ("alti", "pressure_altimeter"),
    ("mslp", "sea_level_pressure"),
    ("vsby", "visibility"),
    ("gust", "wind_gust"),
    ("skyc1", "sky_cover_level_1"),
    ("skyc2", "sky_cover_level_2"),
    ("skyc3", "sky_cover_level_3"),
    ("skyc4", "sky_cover_level_4"),
    ("skyl1", "sky_altitude_level_1"),
    ("skyl2", "sky_altitude_level_2"),
    ("skyl3", "sky_altitude_level_3"),
    ("skyl4", "sky_altitude_level_4"),
    ("wxcodes", "weather_codes"),
    ("ice_accretion_1hr", "ice_accretion_1h"),
    ("ice_accretion_3hr", "ice_accretion_3h"),
    ("ice_accretion_6hr", "ice_accretion_6h"),
    ("peak_wind_gust", "peak_wind_gust"),
    ("peak_wind_drct", "peak_wind_direction"),
    ("peak_wind_time", "peak_wind_time"),
    ("feel", "feel"),
    ("metar", "metar"),
]

FEED_FIELDS: list[str] = ["station", "valid"] + [f for f, _ in FEED_TO_REPORT[1:]]

_REPORT_TYPES = dict(REPORT_FIELDS)

# Feed fields that load as 32-bit floats.
NUMERIC_FEED_FIELDS: list[str] = [
    feed for feed, col in FEED_TO_REPORT if isinstance(_REPORT_TYPES[col], T.FloatType)
]

# Declared all-text schema of a delivered feed file, and of the feed table
# that records each line with its delivery and line number.
FEED_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])
FEED_LINE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + list(FEED_CSV_SCHEMA.fields)
)

FEED_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

STATION_LIST_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("list_pos", T.IntegerType()),
    ]
)

QUERY_POINT_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)


def check_indicator(name: str) -> str:
    """Return ``name`` if it is a numeric report column, else raise ValueError.

    Indicators are always used as column references, never pasted into query
    text, so an unknown name cannot change what a query does.
    """
    if name not in NUMERIC_REPORT_COLUMNS:
        raise ValueError(
            f"unknown or non-numeric indicator {name!r}; choose one of {NUMERIC_REPORT_COLUMNS}"
        )
    return name
