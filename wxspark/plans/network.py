"""Jobs over the station network as a whole: complete series, a full map, and storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxspark.operators import gaps, stats
from wxspark.operators.components import connected
from wxspark.operators.nearest import stations_around, stations_within
from wxspark.paths import checkpoint
from wxspark.sources import tables

INDICATOR = "temperature_fahrenheit"
MONTH = ["year", "month"]
#: The map section: west, east, south, north and the step between grid points, in degrees.
GRID = (19.25, 31.5, 59.5, 70.0, 0.25)
MAP_KM = 200.0
#: A station this close to a grid point stands on it.
SAME_PLACE_KM = 0.001
GALE_KNOTS = 34.0
STORM_HOURS = 6
STORM_KM = 300.0


def monthly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """``station``, ``year``, ``month`` and ``mean`` temperature of the catalog's stations."""
    values = stats.indicator_values(tables.observations(spark, base_dir), INDICATOR)
    means = values.groupBy("station", *MONTH).agg(F.avg("value").alias("mean"))
    return means.join(tables.station_list(spark, base_dir).select("station"), "station", "left_semi")


def gap_filled_monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog station's monthly mean temperature in every month of the archive.

    Months without readings are estimated from the nearest station that fits,
    or stay null where none does; ``source`` tells which.
    """
    stations = tables.station_list(spark, base_dir)
    means = checkpoint(monthly_means(spark, base_dir), "monthly-means")
    number = F.col("year") * 12 + F.col("month") - 1
    span = means.agg(F.min(number).alias("first"), F.max(number).alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last")).alias("n"))
    months = months.select(F.floor(F.col("n") / 12).cast("int").alias("year"), (F.col("n") % 12 + 1).cast("int").alias("month"))
    # The calendar has a row per month of the archive, whatever the number of reports.
    calendar = months.agg(F.collect_list(F.struct(*MONTH)).alias("months"))
    every = stations.select("station").join(F.broadcast(calendar)).select("station", F.inline("months"))
    key = ["station", *MONTH]
    filled = gaps.estimates(every.join(means, key, "left_anti"), means, stations)
    none = {"donor": F.lit(None).cast("string"), "shared_years": F.lit(None).cast("long")}
    known = means.withColumns({"source": F.lit("observed"), **none}).unionByName(filled.withColumn("source", F.lit("estimated")))
    return every.join(known, key, "left").select(*key, "mean", F.coalesce("source", F.lit("missing")).alias("source"), "donor", "shared_years")


def monthly_temperature_grid(spark: SparkSession, base_dir: str, grid: tuple = GRID, km: float = MAP_KM) -> DataFrame:
    """Monthly mean temperature on a regular grid: nearby stations weighted by the inverse square of their distance."""
    west, east, south, north, step = grid
    columns, rows = round((east - west) / step) + 1, round((north - south) / step) + 1
    points = spark.range(columns * rows).select(
        (west + F.col("id") % columns * step).alias("longitude"), (south + F.floor(F.col("id") / columns) * step).alias("latitude")
    )
    spot = ["longitude", "latitude"]
    near = stations_around(points, spot, tables.station_list(spark, base_dir), km)
    here = F.col("distance_km") <= SAME_PLACE_KM
    weight = F.when(~here, 1 / F.pow("distance_km", F.lit(2)))
    cells = near.join(monthly_means(spark, base_dir), "station").groupBy(*spot, *MONTH).agg(
        F.avg(F.when(here, F.col("mean"))).alias("on_it"),
        (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("around"),
        F.min("mean").alias("least"),
        F.max("mean").alias("most"),
        F.count("*").alias("stations"),
        F.min("distance_km").alias("nearest_km"),
    )
    # Rounding could lift an average of equal means above them.
    value = F.least("most", F.greatest("least", F.coalesce("on_it", "around"))).alias("value")
    return cells.select(*spot, *MONTH, value, "stations", "nearest_km")


def storm_events(spark: SparkSession, base_dir: str, knots: float = GALE_KNOTS, hours: int = STORM_HOURS, km: float = STORM_KM) -> DataFrame:
    """Storms: gale hours joined while they are close in time and place.

    A station's gale hours first form spells without longer pauses. Two
    stations' spells are close exactly if one begins before the other has been
    over for too long, so spells are linked instead of hours.
    """
    stations = tables.station_list(spark, base_dir)
    gusts = tables.observations(spark, base_dir).where(F.col("wind_gust") >= knots).join(stations.select("station"), "station", "left_semi")
    clock = (F.unix_date(F.make_date("year", "month", "day")) * 24 + F.col("hour")).alias("clock")
    gales = gusts.groupBy("station", clock).agg(F.max(F.col("wind_gust").cast("double")).alias("gust"))
    past = Window.partitionBy("station").orderBy("clock")
    begins = F.coalesce(F.col("clock") - F.lag("clock").over(past) > hours, F.lit(True))
    numbered = gales.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(past))
    spells = numbered.groupBy("station", "spell").agg(
        F.min("clock").alias("started"),
        F.max("clock").alias("ended"),
        F.count("*").alias("hours"),
        F.min(F.struct((-F.col("gust")).alias("gust"), "clock", "station")).alias("peak"),
    )
    spells = checkpoint(spells.withColumn("node", F.struct("started", "station")), "spells")

    until = F.col("ended") + hours
    days = F.explode(F.sequence(F.floor(F.col("started") / 24), F.floor(until / 24))).alias("day")
    earlier = spells.select("station", F.col("node").alias("a"), F.col("started").alias("since"), until.alias("until"), days)
    later = spells.select(F.col("station").alias("neighbor"), F.col("node").alias("b"), "started", F.floor(F.col("started") / 24).alias("day"))
    met = earlier.join(stations_within(stations, km).select("station", "neighbor"), "station").join(later, ["neighbor", "day"])
    storms = connected(spells, met.where("started between since and until").select("a", "b"))

    events = spells.join(storms, "node").groupBy("component").agg(
        F.max("ended").alias("ended"),
        F.count_distinct("station").alias("stations"),
        F.sum("hours").alias("station_hours"),
        F.min("peak").alias("peak"),
    )

    def moment(number: str):
        return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, cast({number} as int))")

    return events.select(
        moment("component.started").alias("started"),
        F.col("component.station").alias("first_station"),
        moment("ended").alias("ended"),
        "stations",
        "station_hours",
        (-F.col("peak.gust")).alias("peak_gust"),
        F.col("peak.station").alias("peak_station"),
    )
