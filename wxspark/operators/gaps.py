"""Gaps in monthly station series, filled from neighbours with a common past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.operators.nearest import k_nearest
from wxspark.paths import checkpoint

#: Neighbours looked at first; gaps that none of them fills look further.
RANKED = 64
#: Years in which both stations must know the calendar month.
SHARED_YEARS = 3


def estimates(gaps: DataFrame, means: DataFrame, stations: DataFrame, shared_years: int = SHARED_YEARS) -> DataFrame:
    """``mean``, ``donor`` and ``shared_years`` for each gap (``station``, ``year``, ``month``) that a neighbour can fill.

    ``means`` has ``station``, ``year``, ``month`` and ``mean``. The donor is the
    nearest station with a mean in the gap and enough years in which both know
    that calendar month; the average difference in these years is added to its mean.
    """
    month = ["station", "month"]
    total = stations.count()
    # A station that lacks the years itself shares them with nobody.
    known = means.groupBy(*month).count().where(F.col("count") >= shared_years).select(*month)
    pending = checkpoint(gaps.join(known, month), "gaps")
    theirs = means.select(F.col("station").alias("donor"), "year", "month", F.col("mean").alias("donor_mean"))
    found = [pending.select("station", "year", "month").where("false").withColumns({"mean": F.lit(0.0), "donor": F.lit(""), "shared_years": F.lit(0).cast("long")})]
    seen, k = 0, RANKED
    while seen < total - 1 and not pending.isEmpty():
        asked = pending.select(*month).distinct()
        points = stations.join(asked, "station", "left_semi").select(F.col("station").alias("_self"), "longitude", "latitude")
        near = k_nearest(points, ["_self"], stations, k=min(k, total - 1), exclude_same="_self").where(F.col("rank") > seen)
        near = near.select(F.col("_self").alias("station"), F.col("station").alias("donor"), "rank")
        common = asked.join(near, "station").join(means, month).join(theirs, ["donor", "year", "month"])
        offsets = common.groupBy(*month, "donor", "rank").agg(F.count("*").alias("shared_years"), F.avg(F.col("mean") - F.col("donor_mean")).alias("offset"))
        offers = pending.join(offsets.where(F.col("shared_years") >= shared_years), month).join(theirs, ["donor", "year", "month"])
        offer = F.struct("rank", (F.col("donor_mean") + F.col("offset")).alias("mean"), "donor", "shared_years")
        best = offers.groupBy("station", "year", "month").agg(F.min(offer).alias("best"))
        found.append(checkpoint(best.select("station", "year", "month", "best.mean", "best.donor", "best.shared_years"), "filled"))
        pending = checkpoint(pending.join(found[-1], ["station", "year", "month"], "left_anti"), "gaps")
        seen, k = k, k * 8
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
