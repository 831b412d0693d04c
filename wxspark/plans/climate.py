"""Climate clustering jobs: station means, the elbow sweep, the knee and labels.

The clustering of a period is computed once per call of :func:`cluster_period`
and every table (curve, knee, labels, profile) is derived from that one run,
so they always agree with each other. Labels are written with the chosen k and
the centroids to a fresh folder under the session's shared folder, and read
back from there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxspark.functions.geo import mercator_x, mercator_y
from wxspark.operators import clustering as cl
from wxspark.operators.knee import elbow_table
from wxspark.paths import fresh_dir
from wxspark.sources import tables

PERIOD = (2010, 2014)
YEARS = (2005, 2014)


@dataclass
class PeriodClustering:
    points: DataFrame  # station, latitude, longitude, temperature, dew_point, feel, readings
    fits: dict  # k -> Fit
    curve: DataFrame  # k, cost, smoothed, difference, is_knee
    knee: int
    labels: DataFrame | None  # points with cluster (and k, centroids) as written


def _knee_of(spark, fits: dict) -> tuple[DataFrame, int]:
    curve = cl.curve_frame(spark, {(): fits})
    table = elbow_table(curve)
    rows = table.where("is_knee").select("k").collect()
    return table, (int(rows[0]["k"]) if rows else 0)


def cluster_period(
    spark: SparkSession, observations: DataFrame, years=PERIOD, seed: int = 1, write: bool = True
) -> PeriodClustering:
    """Cluster the climate points of a period with k chosen at the knee of its cost curve."""
    points = cl.stage_points(cl.climate_points(observations, years))
    fits = cl.sweep(points, seed=seed)
    curve, knee = _knee_of(spark, fits)
    labels = None
    if knee:
        fit = fits[knee]
        labelled = fit.labelled.withColumns(
            {
                "k": F.lit(knee).cast("int"),
                "centroid_temperature": F.element_at(
                    F.array(*[F.lit(t) for t, _ in fit.centroids]), F.col("cluster") + 1
                ),
                "centroid_dew_point": F.element_at(
                    F.array(*[F.lit(d) for _, d in fit.centroids]), F.col("cluster") + 1
                ),
            }
        )
        if write:
            path = fresh_dir(spark, "climate-clusters")
            labelled.write.parquet(path)
            labelled = spark.read.parquet(path)
        labels = labelled
    return PeriodClustering(points, fits, curve, knee, labels)


def station_climate_means(spark: SparkSession, base_dir: str, years=PERIOD) -> DataFrame:
    """Mean temperature, dew point and feel per station position, rounded half to even."""
    pts = cl.climate_points(tables.observations(spark, base_dir), years)
    return pts.select(
        "station", "latitude", "longitude", "temperature", "dew_point", "feel", "readings"
    )


def inertia_curve(spark: SparkSession, base_dir: str, years=PERIOD) -> DataFrame:
    """K-means cost of the climate points for k = 1..min(9, distinct points)."""
    res = cluster_period(spark, tables.observations(spark, base_dir), years, write=False)
    return res.curve.select("k", "cost")


def cluster_elbow_curve(spark: SparkSession, base_dir: str, years=PERIOD) -> DataFrame:
    """Cost per k with smoothed value, difference curve and the knee marked."""
    res = cluster_period(spark, tables.observations(spark, base_dir), years, write=False)
    return res.curve.select("k", "cost", "smoothed", "difference", "is_knee")


def elbow_point(spark: SparkSession, base_dir: str, years=PERIOD) -> DataFrame:
    """The chosen number of clusters and the number of climate points."""
    res = cluster_period(spark, tables.observations(spark, base_dir), years, write=False)
    n = res.points.count()
    schema = T.StructType([T.StructField("knee", T.IntegerType()), T.StructField("points", T.LongType())])
    return spark.createDataFrame([(res.knee if n else 0, n)], schema)


def _labelled_output(labels: DataFrame) -> DataFrame:
    return labels.select(
        "station",
        "latitude",
        "longitude",
        "temperature",
        "dew_point",
        "cluster",
        mercator_x("longitude").alias("x_m"),
        mercator_y("latitude").alias("y_m"),
    )


def _empty(spark, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


CLUSTER_DDL = (
    "station string, latitude float, longitude float, temperature double, dew_point double, "
    "cluster int, x_m double, y_m double"
)
PROFILE_DDL = (
    "cluster int, members bigint, stations bigint, centroid_temperature double, "
    "centroid_dew_point double, cost double"
)
BY_YEAR_DDL = (
    "year int, station string, latitude float, longitude float, temperature double, "
    "dew_point double, k int, cluster int"
)


def cluster_stations(spark: SparkSession, base_dir: str, years=PERIOD) -> DataFrame:
    """Stations grouped by climate (k at the elbow), labelled with map positions."""
    res = cluster_period(spark, tables.observations(spark, base_dir), years)
    if res.labels is None:
        return _empty(spark, CLUSTER_DDL)
    return _labelled_output(res.labels)


def profile(labels: DataFrame) -> DataFrame:
    """Per cluster: members, distinct stations, centroid and summed squared distance."""
    sq = F.pow(F.col("temperature") - F.col("centroid_temperature"), 2) + F.pow(
        F.col("dew_point") - F.col("centroid_dew_point"), 2
    )
    return labels.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_distinct("station").alias("stations"),
        F.avg("temperature").alias("centroid_temperature"),
        F.avg("dew_point").alias("centroid_dew_point"),
        F.sum(sq).alias("cost"),
    )


def cluster_profile(spark: SparkSession, base_dir: str, years=PERIOD) -> DataFrame:
    """Size, centroid and spread of each climate cluster."""
    res = cluster_period(spark, tables.observations(spark, base_dir), years)
    if res.labels is None:
        return _empty(spark, PROFILE_DDL)
    return profile(res.labels).select(
        "cluster", "members", "stations", "centroid_temperature", "centroid_dew_point", "cost"
    )


def cluster_stations_by_year(spark: SparkSession, base_dir: str, years=YEARS, seed: int = 1) -> DataFrame:
    """The climate clustering repeated for each single year, each with its own k.

    Points of all years are computed in one aggregation; the sweeps of the
    years run concurrently, and all knees come from one windowed pass over
    the stacked cost curves.
    """
    all_points = cl.stage_points(
        cl.climate_points(tables.observations(spark, base_dir), years, by_year=True)
    )
    present = sorted(r["year"] for r in all_points.select("year").distinct().collect())
    if not present:
        return _empty(spark, BY_YEAR_DDL)

    def run(year):
        pts = all_points.where(F.col("year") == year).drop("year")
        return year, cl.sweep(pts, seed=seed, parallelism=4)

    with ThreadPoolExecutor(max_workers=4) as pool:
        sweeps = dict(pool.map(run, present))
    curves = cl.curve_frame(spark, sweeps, [("year", T.IntegerType())])
    knees = {
        int(r["year"]): int(r["k"])
        for r in elbow_table(curves, ["year"]).where("is_knee").select("year", "k").collect()
    }
    parts = []
    for year in present:
        k = knees.get(year)
        if not k:
            continue
        parts.append(
            sweeps[year][k].labelled.select(
                F.lit(year).cast("int").alias("year"),
                "station",
                "latitude",
                "longitude",
                "temperature",
                "dew_point",
                F.lit(k).cast("int").alias("k"),
                "cluster",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = fresh_dir(spark, "climate-clusters-by-year")
    out.write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(
        F.col("year").cast("int").alias("year"),
        "station",
        "latitude",
        "longitude",
        "temperature",
        "dew_point",
        "k",
        "cluster",
    )
