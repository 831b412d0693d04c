"""Classical additive decomposition of every key's monthly series at once.

The series of a key are its months with data, in order and numbered
i = 0, 1, ...; gaps are skipped, so the period counts rows, not calendar
months. Trend is the centred moving average of the period (for an even
period the two end weights are halved); seasonal is the average of
value - trend per phase i mod period, centred so the phase averages sum to
zero; residual is what is left. Everything is window and group arithmetic
over the (small) monthly table, partitioned by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _trend(value: str, w, period: int):
    v = F.col(value)
    half = period // 2
    if period % 2 == 0:
        terms = [F.lag(v, half).over(w) / 2]
        terms += [F.lag(v, j).over(w) for j in range(half - 1, 0, -1)]
        terms += [v]
        terms += [F.lead(v, j).over(w) for j in range(1, half)]
        terms += [F.lead(v, half).over(w) / 2]
    else:
        terms = [F.lag(v, j).over(w) for j in range(half, 0, -1)]
        terms += [v]
        terms += [F.lead(v, j).over(w) for j in range(1, half + 1)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / period


def decompose(
    monthly: DataFrame,
    keys: Sequence[str] = ("station",),
    order: Sequence[str] = ("year", "month"),
    value: str = "mean",
    period: int = 4,
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``residual`` columns to a monthly table.

    A key with fewer than ``2 * period`` months gets NULL seasonal and residual
    throughout; trend is NULL for the first and last ``period // 2`` rows.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    whole = Window.partitionBy(*keys)
    series = (
        monthly.withColumn("_i", F.row_number().over(w) - 1)
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("trend", _trend(value, w, period))
        .withColumn("_phase", (F.col("_i") % period).cast("int"))
    )
    phases = (
        series.where(F.col("_n") >= 2 * period)
        .groupBy(*keys, "_phase")
        .agg(F.avg(F.col(value) - F.col("trend")).alias("_phase_avg"))
    )
    phases = phases.withColumn(
        "seasonal", F.col("_phase_avg") - F.avg("_phase_avg").over(Window.partitionBy(*keys))
    ).drop("_phase_avg")
    out = series.join(phases, [*keys, "_phase"], "left")
    out = out.withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal"))
    return out.drop("_i", "_n", "_phase")
