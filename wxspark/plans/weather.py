"""Weather at airports over the years: flying conditions, rainfall and warming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxspark.operators import stats
from wxspark.sources import tables

HOUR = ["year", "month", "day", "hour"]
#: Flying conditions from best to worst.
CATEGORIES = ["vfr", "mvfr", "ifr", "lifr"]


def ceiling_feet():
    """The lowest cloud layer that covers more than half the sky; infinite without one."""
    layers = [
        F.when(F.btrim(F.col(f"sky_cover_level_{i}")).isin("BKN", "OVC", "VV"), F.col(f"sky_altitude_level_{i}").cast("double"))
        for i in range(1, 5)
    ]
    return F.coalesce(F.least(*layers), F.lit(float("inf")))


def flight_category():
    """A report's flying conditions as a place in ``CATEGORIES``."""
    ceiling, miles = F.col("ceiling"), F.col("visibility")
    return (
        F.when((ceiling < 500) | (miles < 1), 3).when((ceiling < 1000) | (miles < 3), 2).when((ceiling <= 3000) | (miles <= 5), 1).otherwise(0)
    )


def flight_category_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hours each station had each kind of flying conditions, by calendar month and hour of day.

    An hour counts once, under the worst conditions reported in it.
    """
    reports = tables.observations(spark, base_dir).where("visibility is not null").withColumn("ceiling", ceiling_feet())
    hours = reports.groupBy("station", *HOUR).agg(F.max(flight_category()).alias("category"))
    counts = [F.count_if(F.col("category") == i).alias(name) for i, name in enumerate(CATEGORIES)]
    return hours.groupBy("station", "month", "hour").agg(F.count("*").alias("hours"), *counts)


def rainfall_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rainfall of every station: total, wet days, wettest day and heaviest 24 hours.

    A reading is the rain so far in its clock hour, so an hour's rain is its
    greatest reading. The 24 hours end in the month and may begin before it.
    """
    rain = stats.indicator_values(tables.observations(spark, base_dir), "one_hour_precipitation", keys=("station", *HOUR))
    hours = rain.groupBy("station", *HOUR).agg(F.max("value").alias("rain"))
    number = F.unix_date(F.make_date("year", "month", "day")) * 24 + F.col("hour")
    # A station has at most one row per hour here, however often it reports.
    past_day = Window.partitionBy("station").orderBy("number").rangeBetween(-23, 0)
    hours = hours.withColumn("number", number).withColumn("past_day", F.sum("rain").over(past_day))
    days = hours.groupBy("station", "year", "month", "day").agg(F.count("*").alias("hours"), F.sum("rain").alias("rain"), F.max("past_day").alias("past_day"))
    return days.groupBy("station", "year", "month").agg(
        F.sum("hours").alias("hours"),
        F.sum("rain").alias("total"),
        F.count_if(F.col("rain") > 0).alias("wet_days"),
        F.max("rain").alias("wettest_day"),
        # The wettest day is such a stretch itself; sums in another order may round below it.
        F.greatest(F.max("past_day"), F.max("rain")).alias("heaviest_24h"),
    )


def station_temperature_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's warming in °F per decade: the median slope between the same months of different years.

    Comparing like months leaves out the seasons, and the median absurd
    readings. A station has few monthly means, so they are paired within a row.
    """
    values = stats.indicator_values(tables.observations(spark, base_dir), "temperature_fahrenheit")
    means = values.groupBy("station", "year", "month").agg(F.avg("value").alias("mean"))
    years = means.groupBy("station", "month").agg(F.array_sort(F.collect_list(F.struct("year", "mean"))).alias("years"))
    slopes = F.expr("""
        flatten(transform(years, (a, i) -> transform(
            slice(years, i + 2, size(years)), b -> (b.mean - a.mean) / (b.year - a.year))))
    """)
    stations = years.groupBy("station").agg(
        F.sum(F.size("years")).alias("months"), F.array_sort(F.flatten(F.collect_list(slopes))).alias("slopes")
    )
    middle = F.expr("(slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2]) / 2")
    return stations.where(F.size("slopes") > 0).select(
        "station", "months", F.size("slopes").cast("long").alias("pairs"), (10 * middle).alias("trend_per_decade")
    )
