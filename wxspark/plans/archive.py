"""Archive and catalog checks: storage-key losses, conflicts, coverage, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.functions.geo import with_map_position
from wxspark.operators import dedupe, quality
from wxspark.operators.nearest import station_neighbors as _neighbors
from wxspark.sources import tables

ARCHIVE_COLUMNS = dedupe.archive_columns()


def last_reading_per_station_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive reduced to the last-loaded report per station, position and day."""
    return dedupe.last_per_station_day(tables.observations(spark, base_dir)).select(*ARCHIVE_COLUMNS)


def last_reading_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive reduced to one report per minute across all stations (the time table's key)."""
    return dedupe.last_per_minute(tables.observations(spark, base_dir)).select(*ARCHIVE_COLUMNS)


def conflicting_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-minutes reported more than once, and whether the copies disagree."""
    return quality.conflicting_readings(tables.observations(spark, base_dir))


def key_loss_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: rows and the reports each storage key would keep."""
    return quality.key_loss_summary(tables.observations(spark, base_dir))


def indicator_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, zero and range of every numeric indicator."""
    return quality.indicator_profile(tables.observations(spark, base_dir))


def station_year_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each station reported in each year."""
    return quality.station_year_coverage(tables.observations(spark, base_dir))


def station_position_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position each station reported from, with first and last use."""
    return quality.station_position_history(tables.observations(spark, base_dir)).select(
        "station", "longitude", "latitude", "reports", "first_seen", "last_seen", "position_rank"
    )


def catalog_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog codes against reporting codes, and how far reported positions stray."""
    return quality.catalog_reconciliation(
        tables.station_list(spark, base_dir), tables.observations(spark, base_dir)
    )


def approx_daily_station_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting stations and reports per day.

    A sketch would be off by a whole station on some days with few of them, so
    stations are counted exactly, from the small table of station-days.
    """
    return (
        tables.observations(spark, base_dir)
        .groupBy("year", "month", "day", "station")
        .agg(F.count(F.lit(1)).alias("reports"))
        .groupBy("year", "month", "day")
        .agg(F.count("station").alias("stations"), F.sum("reports").alias("reports"))
    )


def station_map_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog station projected to map metres, with the viewport flag."""
    cat = tables.station_list(spark, base_dir)
    return with_map_position(cat).select("station", "longitude", "latitude", "x_m", "y_m", "in_view")


def station_neighbors(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The three nearest other catalog stations of every catalog station."""
    return _neighbors(tables.station_list(spark, base_dir), k=k)
