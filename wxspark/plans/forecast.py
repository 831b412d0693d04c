"""Forecasts of daily temperature, learned from the archive."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxspark.operators import stats
from wxspark.paths import checkpoint
from wxspark.sources import tables

DAY = ["year", "month", "day"]
#: Daily means outside this range (°F) are faults; nothing is learned from them.
PLAUSIBLE_F = (-60.0, 110.0)
#: A daily mean further than this from normal says nothing about the next day.
CREDIBLE_F = 40.0
#: Days on either side that count towards the normal of a day of the year.
SEASON_DAYS = 10
#: Days back over which departures from normal are averaged; the longest span stands for the station itself.
SPANS = {"days_3": 3, "days_10": 10, "days_60": 60, "always": None}


def seasonal_normals(daily: DataFrame) -> DataFrame:
    """``season`` (day of the year) and ``normal``: the network's mean temperature around that day."""
    sums = daily.where(F.col("mean").between(*PLAUSIBLE_F)).groupBy("season").agg(F.sum("mean").alias("total"), F.count("*").alias("n"))
    around = F.explode(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS))).alias("apart")
    spread = sums.select("season", "total", "n", around).withColumn("season", F.pmod(F.col("season") + F.col("apart") - 1, F.lit(366)) + 1)
    return spread.groupBy("season").agg((F.sum("total") / F.sum("n")).alias("normal"))


def forecast_days(daily: DataFrame, year: int) -> DataFrame:
    """``actual``, ``last_mean`` and ``forecast`` of each station's days in ``year`` that have an earlier day.

    ``daily`` has ``station``, ``year``, ``month``, ``day`` and ``mean``. Normals
    and weights are learned from the years before; a forecast then uses the
    station's earlier days only. Without earlier years it is the latest mean.
    """
    date = F.make_date(*DAY)
    daily = daily.where(F.col("year") <= year).withColumns({"number": F.unix_date(date), "season": F.dayofyear(date)})
    daily = checkpoint(daily, "daily-means")
    departure = F.col("mean") - F.col("normal")
    known = daily.join(seasonal_normals(daily.where(F.col("year") < year)), "season", "left")
    known = known.withColumn("departure", F.when(F.abs(departure) <= CREDIBLE_F, departure))
    # A station has one row per day here, however often it reports.
    past = Window.partitionBy("station").orderBy("number")
    spans = {name: F.avg("departure").over(past.rangeBetween(-days if days else Window.unboundedPreceding, -1)) for name, days in SPANS.items()}
    rows = known.withColumns({"last_mean": F.lag("mean").over(past), **spans}).where("last_mean is not null")
    # A span without readings takes the next longer one's value.
    names = list(SPANS)
    rows = rows.withColumns({name: F.coalesce(*names[i:], F.lit(0.0)) for i, name in enumerate(names)})
    rows = checkpoint(VectorAssembler(inputCols=names, outputCol="features").transform(rows), "forecast-rows")

    past_years = rows.where((F.col("year") < year) & F.col("departure").isNotNull())
    asked = rows.where(F.col("year") == year)
    if past_years.isEmpty():
        forecast = F.col("last_mean")
    else:
        asked = LinearRegression(labelCol="departure", predictionCol="ahead", solver="normal").fit(past_years).transform(asked)
        forecast = F.coalesce(F.col("normal") + F.col("ahead"), F.col("last_mean"))
    return asked.select("station", *DAY, F.col("mean").alias("actual"), "last_mean", forecast.alias("forecast"))


def daily_temperature_forecast(spark: SparkSession, base_dir: str, year: int = 2014) -> DataFrame:
    """Each station's daily mean temperature of a year, forecast from earlier days, beside the actual one."""
    values = stats.indicator_values(tables.observations(spark, base_dir), "temperature_fahrenheit", keys=("station", *DAY))
    return forecast_days(values.groupBy("station", *DAY).agg(F.avg("value").alias("mean")), year)
