"""Map jobs: one value per station and hour, with map position and colour scale.

The single-instant map reads one date and hour (all minutes). On a table
partitioned by year and month that filter prunes to one partition; on a flat
file it is pushed to the Parquet scan. The archive-wide variants compute
every hour at once.
"""

from __future__ import annotations

import re
from datetime import date as _date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import blend
from wxspark.plans import ingest
from wxspark.schema import check_indicator
from wxspark.sources import tables

SNAPSHOT_INDICATOR = "temperature_fahrenheit"
SNAPSHOT_DATE = "2012-01-15"
SNAPSHOT_HOUR = 12
# Text form of a date parameter: year-month-day.
DATE_PATTERN = re.compile(r"^(\d{1,4})-(\d{1,2})-(\d{1,2})$")


def parse_date(text: str) -> tuple[int, int, int]:
    """(year, month, day) of a year-month-day date; ValueError for anything else."""
    m = DATE_PATTERN.match(text or "")
    if not m:
        raise ValueError(f"date must be year-month-day, got {text!r}")
    y, mo, d = (int(g) for g in m.groups())
    _date(y, mo, d)
    return y, mo, d


def instant_filter(df: DataFrame, when: str, hour: int) -> DataFrame:
    y, mo, d = parse_date(when)
    if not 0 <= int(hour) <= 23:
        raise ValueError(f"hour must be 0-23, got {hour!r}")
    return df.where(
        (F.col("year") == y) & (F.col("month") == mo) & (F.col("day") == d) & (F.col("hour") == int(hour))
    )


def scan_instant(observations: DataFrame, indicator: str, when: str, hour: int) -> DataFrame:
    """Stored reports of one date and hour: load order where known, station, minute, position and the indicator."""
    check_indicator(indicator)
    return instant_filter(observations, when, hour).select(
        *[c for c in ("ingest_seq",) if c in observations.columns],
        "station",
        "minute",
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col(indicator).cast("double").alias("value"),
    )


def reports_at_instant(
    spark: SparkSession,
    base_dir: str,
    when: str = SNAPSHOT_DATE,
    hour: int = SNAPSHOT_HOUR,
    indicator: str = SNAPSHOT_INDICATOR,
) -> DataFrame:
    """The stored reports of one date and hour, all minutes, with one indicator."""
    return scan_instant(tables.observations(spark, base_dir), indicator, when, hour)


def snapshot_at(observations: DataFrame, indicator: str, when: str, hour: int, method: str = "blend"):
    check_indicator(indicator)
    obs = instant_filter(observations, when, hour)
    hourly = blend.hourly_values(obs, indicator, method=method)
    return blend.snapshot(hourly).select(
        "station", "value", "readings", "longitude", "latitude", "x_m", "y_m", "in_view", "scale"
    )


def indicator_snapshot(
    spark: SparkSession,
    base_dir: str,
    indicator: str = SNAPSHOT_INDICATOR,
    when: str = SNAPSHOT_DATE,
    hour: int = SNAPSHOT_HOUR,
) -> DataFrame:
    """Map table for one instant: blended value per station, map position and colour scale."""
    return snapshot_at(tables.observations(spark, base_dir), indicator, when, hour)


def hourly_blend(spark: SparkSession, base_dir: str, indicator: str = "wind_speed") -> DataFrame:
    """Blended hourly value of every station and hour of the archive (wind speed)."""
    return blend.hourly_values(tables.observations(spark, base_dir), indicator).select(
        *blend.STATION_HOUR_KEY, "value", "readings", "longitude", "latitude"
    )


def hourly_mean(spark: SparkSession, base_dir: str, indicator: str = "wind_speed") -> DataFrame:
    """Plain hourly mean per station and hour, zero readings kept."""
    return blend.hourly_values(
        tables.observations(spark, base_dir), indicator, method="mean", drop_zero=False
    ).select(*blend.STATION_HOUR_KEY, "value", "readings", "longitude", "latitude")


def snapshot_all(observations: DataFrame, indicator: str = SNAPSHOT_INDICATOR) -> DataFrame:
    """The map table of every hour of the archive or of a stored table."""
    return blend.snapshot(blend.hourly_values(observations, indicator)).select(
        *blend.HOUR_KEY,
        "station",
        "value",
        "readings",
        "longitude",
        "latitude",
        "x_m",
        "y_m",
        "in_view",
        "scale",
    )


def hourly_snapshot_all(spark: SparkSession, base_dir: str, indicator: str = SNAPSHOT_INDICATOR) -> DataFrame:
    """The map table for every hour of the archive at once, with a per-hour colour scale."""
    return snapshot_all(tables.observations(spark, base_dir), indicator)


def map_after_load(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Load the feed into the time table, one report a minute, and map every hour that it holds."""
    columns = [*blend.STATION_HOUR_KEY, "minute", "longitude", "latitude", SNAPSHOT_INDICATOR]
    return snapshot_all(ingest.ingest_minute_table(spark, base_dir, path).select(*columns))


def snapshot_coverage(spark: SparkSession, base_dir: str, indicator: str = SNAPSHOT_INDICATOR) -> DataFrame:
    """Per hour: stations with a usable value and the least and greatest blended value."""
    hourly = blend.hourly_values(tables.observations(spark, base_dir), indicator)
    return blend.coverage(hourly)


def approx_hourly_median(spark: SparkSession, base_dir: str, indicator: str = SNAPSHOT_INDICATOR) -> DataFrame:
    """Per hour: exact station count and approximate median of the blended values."""
    hourly = blend.hourly_values(tables.observations(spark, base_dir), indicator)
    return blend.approx_median(hourly)
