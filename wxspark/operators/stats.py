"""Period statistics of one indicator: monthly, quarterly, bands, matrices.

All statistics are plain grouped aggregations (count, avg, min, max,
stddev_pop), so Spark computes partial aggregates in every map task and
shuffles one small row per group and task, whatever the skew between
stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.functions.calendar import month_start, quarter
from wxspark.operators.dedupe import STATION_DAY_KEY, last_per_key
from wxspark.schema import INDICATORS, check_indicator

STAT_COLUMNS = ["n", "mean", "min", "max", "std"]


def indicator_values(
    df: DataFrame,
    indicator: str,
    keys: Sequence[str] = ("station", "year", "month"),
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Project ``keys`` plus the indicator as a double ``value``; NULL values dropped."""
    check_indicator(indicator)
    if years is not None:
        df = df.where(F.col("year").between(years[0], years[1]))
    return df.select(*keys, F.col(indicator).cast("double").alias("value")).where(
        F.col("value").isNotNull()
    )


def station_day_values(
    observations: DataFrame,
    indicator: str,
    years: tuple[int, int] | None = None,
    keys: Sequence[str] = ("station", "year", "month"),
) -> DataFrame:
    """Indicator values as the station table holds them.

    Keeps the last-loaded row per station, position and day (a NULL there hides
    earlier values), then drops NULL values; zeros stay. The year filter runs
    first, so it reaches the Parquet scan; the key includes the year, so this
    does not change which row wins. Rows without ``ingest_seq`` come from the
    stored station table, which holds one row per key already.
    """
    check_indicator(indicator)
    df = observations
    if years is not None:
        df = df.where(F.col("year").between(years[0], years[1]))
    if "ingest_seq" in df.columns:
        df = last_per_key(df.select(*STATION_DAY_KEY, "ingest_seq", indicator), STATION_DAY_KEY, ["ingest_seq"], drop_null_keys=True)
    return df.select(*keys, F.col(indicator).cast("double").alias("value")).where(
        F.col("value").isNotNull()
    )


def for_stations(df: DataFrame, stations: Sequence[str]) -> DataFrame:
    """Only the rows of the given station codes (exact text); every report works for all otherwise."""
    return df.where(F.col("station").isin(list(stations)))


def chronological_order(df: DataFrame, keys: Sequence[str] = ("station",), time=("year", "month")) -> DataFrame:
    """Sort a final result by key, then time; applied last, as it costs a range shuffle."""
    return df.orderBy(*keys, *time)


def stats_by(values: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """n, mean, min, max and population standard deviation per group."""
    v = F.col(value)
    return values.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_pop(v).alias("std"),
    )


def monthly_stats(values: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Statistics per (keys, year, month)."""
    return stats_by(values, [*keys, "year", "month"])


def quarterly_stats(values: DataFrame, keys: Sequence[str] = ("station", "year")) -> DataFrame:
    """Statistics per (keys, quarter), from the readings themselves."""
    return stats_by(values.withColumn("quarter", quarter("month")), [*keys, "quarter"])


def with_bands(stats: DataFrame) -> DataFrame:
    """Error-bar columns: mean -/+ std and whisker lengths to min and max.

    Whiskers are clamped at zero so that rounding in the mean of equal values
    never yields a negative length.
    """
    return stats.withColumns(
        {
            "mean_minus_std": F.col("mean") - F.col("std"),
            "mean_plus_std": F.col("mean") + F.col("std"),
            "whisker_low": F.greatest(F.col("mean") - F.col("min"), F.lit(0.0)),
            "whisker_high": F.greatest(F.col("max") - F.col("mean"), F.lit(0.0)),
        }
    )


def month_year_matrix(
    monthly: DataFrame, keys: Sequence[str] = ("station",), fill: float | None = 0.0
):
    """Long-form month-by-year matrix of monthly means.

    For each key, the rows are every calendar month with data in some year
    crossed with every year with data in some month; a hole gets ``fill`` and
    ``filled = true``. The grid per key is at most 12 x its number of years, and
    is built from per-key month and year sets, not from pairs of rows.
    """
    keys = list(keys)
    axes = monthly.groupBy(*keys).agg(
        F.collect_set("month").alias("_months"), F.collect_set("year").alias("_years")
    )
    grid = axes.select(
        *keys, F.explode("_months").alias("month"), "_years"
    ).select(*keys, "month", F.explode("_years").alias("year"))
    cells = grid.join(monthly.select(*keys, "year", "month", "mean"), [*keys, "year", "month"], "left")
    value = F.col("mean") if fill is None else F.coalesce(F.col("mean"), F.lit(float(fill)))
    return cells.select(
        *keys,
        "month",
        "year",
        value.alias("value"),
        F.col("mean").isNull().alias("filled"),
    )


def monthly_series(monthly: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Monthly means positioned 0, 1, 2, ... per key in month order; gaps skipped."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("month_start")
    return monthly.select(*keys, month_start().alias("month_start"), "mean").withColumn(
        "position", (F.row_number().over(w) - 1).cast("int")
    )


def monthly_climatology(monthly: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per key and calendar month: average of monthly means over the years, each year equal."""
    return monthly.groupBy(*keys, "month").agg(
        F.count("mean").alias("years"),
        F.avg("mean").alias("climatology"),
        F.min("mean").alias("lowest"),
        F.max("mean").alias("highest"),
    )


def monthly_anomalies(monthly: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Each monthly mean with its calendar-month normal and the departure from it."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys, "month")
    return monthly.select(*keys, "year", "month", "mean").withColumn(
        "climatology", F.avg("mean").over(w)
    ).withColumn("anomaly", F.col("mean") - F.col("climatology"))


def stats_all_indicators(
    observations: DataFrame, indicators: Sequence[str] = INDICATORS, keys=("station", "year", "month")
) -> DataFrame:
    """Statistics of every indicator per group, computed in one scan and one shuffle.

    The aggregation is wide (five aggregates per indicator) and the result is
    unpivoted to one row per group and indicator; groups where an indicator
    has no value produce no row for it.
    """
    aggs = []
    for name in indicators:
        v = F.col(name).cast("double")
        aggs += [
            F.count(v).alias(f"{name}__n"),
            F.avg(v).alias(f"{name}__mean"),
            F.min(v).alias(f"{name}__min"),
            F.max(v).alias(f"{name}__max"),
            F.stddev_pop(v).alias(f"{name}__std"),
        ]
    wide = observations.groupBy(*keys).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("indicator"),
                    *[F.col(f"{name}__{s}").alias(s) for s in STAT_COLUMNS],
                )
                for name in indicators
            ]
        )
    ).alias("r")
    return wide.select(*keys, rows).select(*keys, "r.*").where(F.col("n") > 0)


def approx_quantiles(values: DataFrame, keys: Sequence[str], probs=(0.1, 0.5, 0.9), accuracy=10000):
    """Approximate percentiles per group (a GK sketch per group; each result is a data value)."""
    q = F.percentile_approx("value", list(probs), accuracy)
    return values.groupBy(*keys).agg(F.count("value").alias("n"), q.alias("_q"))
