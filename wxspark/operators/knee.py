"""Knee of a decreasing cost curve ("Kneedle", Satopää et al., 2011).

Works on a table of curves (curve keys, k, cost) with windows per curve, so
many curves (one per year, say) are resolved in one pass. For a curve of
K points:

* K <= 2, or all costs equal: the knee is 1.
* With exactly nine points the cost is first smoothed by the least-squares
  polynomial of degree 7, which for nine evenly spaced points is
  ``y - c * (c . y) / 12870`` with c the eighth-difference coefficients.
* x = (k - 1) / (K - 1), s is the smoothed cost scaled to [0, 1], and the
  difference curve is d = 1 - s - x.
* Candidates are interior k whose d exceeds both neighbours'; each has the
  threshold d - 1 / (K - 1). The knee is the first candidate after which d
  falls below its threshold before the next candidate; if none does, the k
  with the greatest d (smallest k on ties).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Eighth-difference coefficients (alternating binomial coefficients of 8) and
# their sum of squares, the degree-7 smoothing filter for nine points.
SMOOTHING_COEFFICIENTS = [1, -8, 28, -56, 70, -56, 28, -8, 1]
SMOOTHING_NORM = 12870


def elbow_table(curves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per curve and k: cost, smoothed, difference and is_knee (one true per curve)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("k")
    whole = Window.partitionBy(*keys)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    coef = F.element_at(F.array(*[F.lit(c) for c in SMOOTHING_COEFFICIENTS]), F.col("k").cast("int"))
    t = (
        curves.select(*keys, F.col("k").cast("int").alias("k"), F.col("cost").cast("double").alias("cost"))
        .withColumn("_K", F.max("k").over(whole))
        .withColumn("_equal", F.max("cost").over(whole) == F.min("cost").over(whole))
        .withColumn("_cy", F.sum(F.when(F.col("_K") == 9, coef * F.col("cost"))).over(whole))
        .withColumn(
            "smoothed",
            F.when(F.col("_K") == 9, F.col("cost") - coef * F.col("_cy") / SMOOTHING_NORM).otherwise(
                F.col("cost")
            ),
        )
        .withColumn("_smin", F.min("smoothed").over(whole))
        .withColumn("_smax", F.max("smoothed").over(whole))
    )
    x = F.try_divide(F.col("k") - 1, (F.col("_K") - 1).cast("double"))
    s = F.try_divide(F.col("smoothed") - F.col("_smin"), F.col("_smax") - F.col("_smin"))
    t = t.withColumn(
        "difference",
        F.when(F.col("_equal"), F.lit(0.0)).otherwise(F.coalesce(1 - s - x, F.lit(0.0))),
    )
    d = F.col("difference")
    t = t.withColumn(
        "_cand",
        (F.col("k") > 1)
        & (F.col("k") < F.col("_K"))
        & (d > F.lag(d).over(w))
        & (d > F.lead(d).over(w)),
    ).withColumn("_thr", d - F.try_divide(F.lit(1.0), (F.col("_K") - 1).cast("double")))
    t = t.withColumn(
        "_owner", F.last(F.when(F.col("_cand"), F.col("k")), ignorenulls=True).over(before)
    ).withColumn(
        "_owner_thr", F.last(F.when(F.col("_cand"), F.col("_thr")), ignorenulls=True).over(before)
    ).withColumn(
        "_falls", ~F.col("_cand") & F.col("_owner").isNotNull() & (d < F.col("_owner_thr"))
    )
    confirmed = F.min(F.when(F.col("_falls"), F.col("_owner"))).over(whole)
    best_d = F.min_by(F.col("k"), F.struct(-d, F.col("k"))).over(whole)
    knee = (
        F.when((F.col("_K") <= 2) | F.col("_equal"), F.lit(1))
        .otherwise(F.coalesce(confirmed, best_d))
        .cast("int")
    )
    t = t.withColumn("_knee", knee)
    return t.select(
        *keys,
        "k",
        "cost",
        "smoothed",
        "difference",
        (F.col("k") == F.col("_knee")).alias("is_knee"),
    )


def knees(curves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per curve: its knee."""
    keys = list(keys)
    return elbow_table(curves, keys).where("is_knee").select(*keys, F.col("k").alias("knee"))
