"""Station and place reports: monthly and quarterly statistics, matrices and
seasonal decomposition, for every station at once or for each query point's
nearest station.

Every job takes the session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame; one station or one
point is just a filter on the result.

Two families of inputs are used:

* **station-day rows** (the station-major table's view of the archive): the
  last-loaded report per station, position and day; the interval, year and
  quarter reports read these;
* **all stored rows**, repeats included, for archive-wide statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import stats
from wxspark.operators.nearest import nearest_station as _nearest
from wxspark.operators.seasonal import decompose
from wxspark.paths import checkpoint, fresh_dir
from wxspark.plans import ingest
from wxspark.sources import tables

INTERVAL_INDICATOR = "dew_point_temperature"
INTERVAL_YEARS = (2006, 2012)
YEAR_INDICATOR = "temperature_fahrenheit"
STATION_YEAR = 2010
PLACE_YEAR = 2011
STAT_COLUMNS = ["n", "mean", "min", "max", "std"]
BAND_COLUMNS = ["mean_minus_std", "mean_plus_std", "whisker_low", "whisker_high"]


def _monthly(values: DataFrame) -> DataFrame:
    return stats.monthly_stats(values)


# ---- archive-wide statistics (all stored rows) ---------------------------------


def monthly_stats(spark: SparkSession, base_dir: str, indicator: str = "temperature_fahrenheit") -> DataFrame:
    """Monthly n, mean, min, max and population std per station over the whole archive."""
    values = stats.indicator_values(tables.observations(spark, base_dir), indicator)
    return _monthly(values).select("station", "year", "month", *STAT_COLUMNS)


def quarterly_stats(spark: SparkSession, base_dir: str, indicator: str = "temperature_fahrenheit") -> DataFrame:
    """Quarterly statistics per station and year, from the readings themselves."""
    values = stats.indicator_values(tables.observations(spark, base_dir), indicator)
    return stats.quarterly_stats(values).select("station", "year", "quarter", *STAT_COLUMNS)


def quarterly_bands(spark: SparkSession, base_dir: str, indicator: str = "temperature_fahrenheit") -> DataFrame:
    """Error-bar figures per station-quarter: mean -/+ std and whiskers to min and max."""
    values = stats.indicator_values(tables.observations(spark, base_dir), indicator)
    banded = stats.with_bands(stats.quarterly_stats(values))
    return banded.select("station", "year", "quarter", "mean", "std", *BAND_COLUMNS)


def monthly_stats_all_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statistics of every numeric indicator per station, in one pass."""
    return stats.stats_all_indicators(tables.observations(spark, base_dir))


def _archive_monthly_means(spark, base_dir, indicator="temperature_fahrenheit"):
    values = stats.indicator_values(tables.observations(spark, base_dir), indicator)
    return values.groupBy("station", "year", "month").agg(F.avg("value").alias("mean"))


def monthly_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's normal temperature per calendar month (each year weighs the same)."""
    clim = stats.monthly_climatology(_archive_monthly_means(spark, base_dir))
    return clim.select("station", "month", "years", "climatology", "lowest", "highest")


def monthly_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure of each station-month's mean temperature from its calendar-month normal."""
    return stats.monthly_anomalies(_archive_monthly_means(spark, base_dir)).select(
        "station", "year", "month", "mean", "climatology", "anomaly"
    )


def seasonal_decomposition(spark: SparkSession, base_dir: str, period: int = 12) -> DataFrame:
    """Trend, yearly seasonal part and residual of every station's monthly mean temperature."""
    monthly = _archive_monthly_means(spark, base_dir)
    return decompose(monthly, period=period).select(
        "station", "year", "month", "mean", "trend", "seasonal", "residual"
    )


def approx_monthly_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of temperature per station-month."""
    values = stats.indicator_values(tables.observations(spark, base_dir), "temperature_fahrenheit")
    q = stats.approx_quantiles(values, ["station", "year", "month"])
    return q.select(
        "station",
        "year",
        "month",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


# ---- the station reports (station-day rows) ------------------------------------


def interval_report(
    observations: DataFrame,
    indicator: str = INTERVAL_INDICATOR,
    years: tuple[int, int] = INTERVAL_YEARS,
    period: int = 4,
) -> DataFrame:
    """Monthly statistics of an indicator with an additive decomposition of the means."""
    values = stats.station_day_values(observations, indicator, years)
    monthly = _monthly(values)
    return decompose(monthly, period=period).select(
        "station", "year", "month", *STAT_COLUMNS, "trend", "seasonal", "residual"
    )


def station_interval_report(
    spark: SparkSession,
    base_dir: str,
    indicator: str = INTERVAL_INDICATOR,
    years: tuple[int, int] = INTERVAL_YEARS,
) -> DataFrame:
    """The interval report for every station: dew point 2006-2012, period-4 decomposition."""
    return interval_report(tables.observations(spark, base_dir), indicator, years)


def year_report(observations: DataFrame, indicator: str = YEAR_INDICATOR, year: int = STATION_YEAR):
    values = stats.station_day_values(observations, indicator, (year, year))
    return _monthly(values).select("station", "month", *STAT_COLUMNS)


def station_year_report(
    spark: SparkSession, base_dir: str, indicator: str = YEAR_INDICATOR, year: int = STATION_YEAR
) -> DataFrame:
    """One year's monthly statistics for every station (temperature, 2010)."""
    return year_report(tables.observations(spark, base_dir), indicator, year)


def quarter_report(observations: DataFrame, indicator: str = YEAR_INDICATOR, year: int = STATION_YEAR):
    values = stats.station_day_values(observations, indicator, (year, year))
    banded = stats.with_bands(stats.quarterly_stats(values, keys=("station",)))
    return banded.select("station", "quarter", *STAT_COLUMNS, *BAND_COLUMNS)


def station_quarter_report(
    spark: SparkSession, base_dir: str, indicator: str = YEAR_INDICATOR, year: int = STATION_YEAR
) -> DataFrame:
    """Quarterly statistics with error bands for every station (temperature, 2010)."""
    return quarter_report(tables.observations(spark, base_dir), indicator, year)


def _interval_monthly(spark, base_dir, indicator=INTERVAL_INDICATOR, years=INTERVAL_YEARS):
    values = stats.station_day_values(tables.observations(spark, base_dir), indicator, years)
    return values.groupBy("station", "year", "month").agg(F.avg("value").alias("mean"))


def month_year_matrix(
    spark: SparkSession,
    base_dir: str,
    indicator: str = INTERVAL_INDICATOR,
    years: tuple[int, int] = INTERVAL_YEARS,
) -> DataFrame:
    """Month-by-year matrix of monthly means per station in long form, holes filled with 0."""
    m = stats.month_year_matrix(_interval_monthly(spark, base_dir, indicator, years))
    return m.select("station", "month", "year", "value", "filled")


def monthly_series(
    spark: SparkSession,
    base_dir: str,
    indicator: str = INTERVAL_INDICATOR,
    years: tuple[int, int] = INTERVAL_YEARS,
) -> DataFrame:
    """Each station's monthly means positioned 0, 1, ... for decomposition; gaps skipped."""
    s = stats.monthly_series(_interval_monthly(spark, base_dir, indicator, years))
    return s.select("station", "month_start", "position", "mean")


# ---- reports on the stored station table -----------------------------------------


def revised_months(old: DataFrame, new: DataFrame, indicator: str = YEAR_INDICATOR) -> DataFrame:
    """Monthly statistics of the months that a load touched, beside their earlier count and mean.

    ``old`` and ``new`` are two states of a station table; ``source`` names
    where a row of ``new`` comes from. A month counts as touched when ``new``
    holds a row from elsewhere than the archive, even if its figures stay.
    """
    month = ["station", "year", "month"]
    touched = new.where("source != 'observations'").select(*month).distinct()
    now = stats.stats_by(new.join(touched, month, "left_semi").withColumn("value", F.col(indicator).cast("double")), month)
    before = stats.stats_by(old.join(touched, month, "left_semi").withColumn("value", F.col(indicator).cast("double")), month)
    before = before.select(*month, F.col("n").alias("old_n"), F.col("mean").alias("old_mean"))
    return now.join(before, month, "left").select(*month, F.coalesce("old_n", F.lit(0)).alias("old_n"), "old_mean", *STAT_COLUMNS)


def report_after_load(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Merge the feed into the station table and report temperature for the months it touched."""
    target = path or fresh_dir(spark, "station-day-reported")
    layout, columns = ingest.StationDayTable, ["station", "year", "month", "source", YEAR_INDICATOR]
    ingest.upsert_station_day_table(spark, base_dir, target)
    old = ingest.read_merged(spark, target, layout, columns, archive_only=True)
    return revised_months(old, ingest.read_merged(spark, target, layout, columns))


# ---- place reports: each query point's nearest catalog station -----------------


def nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest catalog station and its great-circle distance for every query point."""
    near = _nearest(tables.query_points(spark, base_dir), tables.station_list(spark, base_dir))
    return near.select("point_id", "station", "distance_km")


def _points_near(spark, base_dir) -> DataFrame:
    return nearest_station(spark, base_dir)


def observations_near_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored reports of each query point's nearest station (no fallback)."""
    points = F.array_sort(F.collect_list("point_id")).alias("points")
    # Stored, so that Spark knows how small the lists are and brings them to the reports.
    near = checkpoint(_points_near(spark, base_dir).groupBy("station").agg(points), "points-of-stations")
    obs = tables.observations(spark, base_dir).select(
        "ingest_seq",
        "station",
        "year",
        "month",
        "day",
        "hour",
        "minute",
        F.col("temperature_fahrenheit").cast("double").alias("temperature_fahrenheit"),
        F.col("dew_point_temperature").cast("double").alias("dew_point_temperature"),
    )
    # A report's rows follow each other, so its columns take hardly any room in written files.
    return obs.join(near, "station").select(
        F.explode("points").alias("point_id"),
        "ingest_seq",
        "station",
        "year",
        "month",
        "day",
        "hour",
        "minute",
        "temperature_fahrenheit",
        "dew_point_temperature",
    )


def location_interval_report(
    spark: SparkSession,
    base_dir: str,
    indicator: str = INTERVAL_INDICATOR,
    years: tuple[int, int] = INTERVAL_YEARS,
) -> DataFrame:
    """The interval report of each query point's nearest station.

    Each station is aggregated once; points join to the per-station result.
    """
    report = interval_report(tables.observations(spark, base_dir), indicator, years)
    near = _points_near(spark, base_dir)
    return near.join(report, "station").select(
        "point_id", "station", "distance_km", "year", "month", *STAT_COLUMNS, "trend", "seasonal", "residual"
    )


def location_year_report(
    spark: SparkSession, base_dir: str, indicator: str = YEAR_INDICATOR, year: int = PLACE_YEAR
) -> DataFrame:
    """One year's monthly statistics of each query point's nearest station (2011)."""
    report = year_report(tables.observations(spark, base_dir), indicator, year)
    near = _points_near(spark, base_dir)
    return near.join(report, "station").select(
        "point_id", "station", "distance_km", "month", *STAT_COLUMNS
    )


def location_quarter_report(
    spark: SparkSession, base_dir: str, indicator: str = YEAR_INDICATOR, year: int = PLACE_YEAR
) -> DataFrame:
    """Quarterly statistics with bands of each query point's nearest station (2011)."""
    report = quarter_report(tables.observations(spark, base_dir), indicator, year)
    near = _points_near(spark, base_dir)
    return near.join(report, "station").select(
        "point_id", "station", "quarter", *STAT_COLUMNS, *BAND_COLUMNS
    )


def point_year_matrix(
    spark: SparkSession,
    base_dir: str,
    indicator: str = INTERVAL_INDICATOR,
    years: tuple[int, int] = INTERVAL_YEARS,
) -> DataFrame:
    """Month-by-year matrix of each query point's nearest station, holes as 0."""
    m = stats.month_year_matrix(_interval_monthly(spark, base_dir, indicator, years))
    near = _points_near(spark, base_dir)
    return near.join(m, "station").select("point_id", "station", "month", "year", "value", "filled")


# ---- daily extremes ----------------------------------------------------------------

FROST_POINT_F = 32.0


def daily_extremes(observations: DataFrame, indicator: str = "temperature_fahrenheit") -> DataFrame:
    """Least and greatest reading per station and day, with the number of readings."""
    values = stats.indicator_values(observations, indicator, keys=("station", "year", "month", "day"))
    return values.groupBy("station", "year", "month", "day").agg(
        F.count("value").alias("readings"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def station_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily minimum and maximum temperature per station, from all stored rows."""
    return daily_extremes(tables.observations(spark, base_dir)).select(
        "station", "year", "month", "day", "readings", "low", "high"
    )


def frost_days(spark: SparkSession, base_dir: str, threshold: float = FROST_POINT_F) -> DataFrame:
    """Per station and year: days with a temperature reading, and days whose low is below freezing."""
    daily = daily_extremes(tables.observations(spark, base_dir))
    return daily.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("low") < threshold, 1)).alias("frost_days"),
        F.min("low").alias("lowest"),
    )
