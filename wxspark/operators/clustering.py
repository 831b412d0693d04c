"""Climate clustering of stations: mean features, the elbow sweep and labels.

A climate point is one (station, latitude, longitude) as stored, so a moved
station gives several points; its features are the mean temperature and mean
dew point over the period, rounded to one decimal half to even. The cost of
a clustering is the sum over points of the squared distance to the member
mean of its cluster. The sweep fits MLlib k-means for k = 2..K (the cost at
k = 1 is exact and needs no fit), then checks every fit is a valid
clustering: k non-empty clusters whose centroids are their member means and
every point with a nearest centroid. Clusters are numbered by ascending
centroid temperature, then dew point.

Points are few (one per station position) but are never collected; only the
k-means costs and the at most nine centroids per fit reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxspark.functions.numeric import present_text, round_half_even_1, usable
from wxspark.paths import checkpoint
from wxspark.sources.tables import scan_period

POINT_KEY = ["station", "latitude", "longitude"]
FEATURES = ["temperature", "dew_point"]
MAX_K = 9


def climate_points(
    observations: DataFrame,
    years: tuple[int, int],
    by_year: bool = False,
) -> DataFrame:
    """Mean temperature, dew point and feel per station position over the years.

    A row counts only when station is not empty and position, temperature,
    dew point and feel are all present and non-zero; repeated rows count.
    With ``by_year`` the points are per single year (a ``year`` column leads).
    """
    needed = ["latitude", "longitude", "temperature_fahrenheit", "dew_point_temperature", "feel"]
    cond = present_text("station")
    for c in needed:
        cond = cond & usable(c)
    keys = (["year"] if by_year else []) + POINT_KEY
    return (
        scan_period(observations, years, ["year", "station", *needed])
        .where(cond)
        .groupBy(*keys)
        .agg(
            round_half_even_1(F.avg(F.col("temperature_fahrenheit").cast("double"))).alias("temperature"),
            round_half_even_1(F.avg(F.col("dew_point_temperature").cast("double"))).alias("dew_point"),
            round_half_even_1(F.avg(F.col("feel").cast("double"))).alias("feel"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


@dataclass
class Fit:
    """A valid clustering of one set of points for one k."""

    k: int
    cost: float
    centroids: list[tuple[float, float]]  # member means, in output cluster order
    labelled: DataFrame  # points with a ``cluster`` column (output numbering)


def _sq_dist(t, d, ct: float, cd: float):
    return F.pow(F.col(t) - F.lit(ct), 2) + F.pow(F.col(d) - F.lit(cd), 2)


def _nearest_label(centroids: list[tuple[float, float]], features=FEATURES):
    """Index of the nearest centroid (smallest index on ties), as a Column."""
    t, d = features
    dists = F.array(
        *[F.struct(_sq_dist(t, d, ct, cd).alias("d"), F.lit(i).alias("i")) for i, (ct, cd) in enumerate(centroids)]
    )
    return F.array_min(dists)["i"]


def _member_means(labelled: DataFrame, label: str, features=FEATURES) -> dict[int, tuple[float, float]]:
    t, d = features
    rows = labelled.groupBy(label).agg(F.avg(t).alias("t"), F.avg(d).alias("d")).collect()
    return {int(r[label]): (float(r["t"]), float(r["d"])) for r in rows}


def _settle(points: DataFrame, labelled: DataFrame, k: int, features=FEATURES, max_rounds: int = 100):
    """Lloyd rounds from a labelling until it is a fixed point; None if a cluster empties."""
    label = "_label"
    for _ in range(max_rounds):
        means = _member_means(labelled, label, features)
        if len(means) < k:
            return None
        cents = [means[i] for i in sorted(means)]
        relabelled = points.withColumn("_next", _nearest_label(cents, features))
        moved = (
            relabelled.join(labelled.select(*POINT_KEY, label), POINT_KEY)
            .where(F.col("_next") != F.col(label))
            .limit(1)
            .count()
        )
        if moved == 0:
            return cents
        labelled = relabelled.select(*points.columns, F.col("_next").alias(label))
    return None


def fit_k(points: DataFrame, k: int, seed: int = 1, max_iter: int = 300, attempts: int = 5) -> Fit:
    """A valid k-clustering of ``points`` (features ``temperature``, ``dew_point``).

    MLlib k-means runs with zero tolerance; a fit that converged with k
    non-empty clusters is already a fixed point whose centroids are member
    means, and its training cost is used as is. Otherwise Lloyd rounds settle
    the labelling, and another seed is tried if a cluster comes out empty.
    """
    t, d = FEATURES
    known_cost = None
    if k == 1:
        agg = points.agg(F.avg(t).alias("t"), F.avg(d).alias("d")).collect()[0]
        cents = [(float(agg["t"]), float(agg["d"]))]
    else:
        vec = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(points)
        cents = None
        for attempt in range(attempts):
            model = KMeans(
                k=k,
                seed=seed + attempt,
                maxIter=max_iter,
                tol=0.0,
                featuresCol="_features",
                predictionCol="_label",
            ).fit(vec)
            summary = model.summary
            if summary.numIter < max_iter and min(summary.clusterSizes) > 0 and len(summary.clusterSizes) == k:
                # Converged with zero tolerance: the centres are the member means of
                # an assignment that no longer changes, a Lloyd fixed point, and the
                # training cost is that clustering's cost.
                cents = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
                known_cost = float(summary.trainingCost)
                break
            labelled = model.transform(vec).drop("_features")
            cents = _settle(points, labelled, k)
            if cents is not None:
                break
        if cents is None:
            raise RuntimeError(f"no valid {k}-clustering found")
    order = sorted(range(len(cents)), key=lambda i: cents[i])
    rank = {old: new for new, old in enumerate(order)}
    ordered = [cents[i] for i in order]
    mapping = F.create_map(*[x for old, new in rank.items() for x in (F.lit(old), F.lit(new))])
    labelled = points.withColumn("cluster", mapping[_nearest_label(cents)].cast("int"))
    if known_cost is not None:
        return Fit(k=k, cost=known_cost, centroids=ordered, labelled=labelled)
    cost = labelled.withColumn("_c", F.element_at(F.array(*[F.struct(F.lit(a).alias("t"), F.lit(b).alias("d")) for a, b in ordered]), F.col("cluster") + 1)).select(
        F.sum(F.pow(F.col(t) - F.col("_c.t"), 2) + F.pow(F.col(d) - F.col("_c.d"), 2)).alias("cost")
    ).collect()[0]["cost"]
    return Fit(k=k, cost=float(cost or 0.0), centroids=ordered, labelled=labelled)


def distinct_vectors(points: DataFrame) -> int:
    return points.select(*FEATURES).distinct().count()


def sweep(points: DataFrame, max_k: int = MAX_K, seed: int = 1, parallelism: int = 8) -> dict[int, Fit]:
    """Fits for k = 1..min(max_k, distinct feature vectors), run concurrently."""
    top = min(max_k, distinct_vectors(points))
    if top == 0:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = list(pool.map(lambda k: fit_k(points, k, seed), range(1, top + 1)))
    return {f.k: f for f in fits}


def curve_frame(spark, fits_by_curve: dict, key_fields: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """The cost curves as a small DataFrame (curve keys, k, cost)."""
    fields = [T.StructField(n, t) for n, t in key_fields] + [
        T.StructField("k", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
    ]
    rows = []
    for curve, fits in fits_by_curve.items():
        curve = curve if isinstance(curve, tuple) else (curve,) if key_fields else ()
        rows += [(*curve, f.k, f.cost) for f in fits.values()]
    return spark.createDataFrame(rows, T.StructType(fields))


def stage_points(points: DataFrame) -> DataFrame:
    """Materialise the points once (checkpointed) for the repeated fits of a sweep."""
    return checkpoint(points, "climate-points")
