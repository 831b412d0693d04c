"""Daily forecasts: accuracy on the held-out year, and no look ahead."""

import pytest
from compare import duck
from pyspark.sql import functions as F

from wxspark.operators import stats
from wxspark.plans import forecast
from wxspark.sources import tables

KNOWN = """
WITH daily AS (
  SELECT station, year, month, day, avg(CAST(temperature_fahrenheit AS DOUBLE)) AS actual
  FROM observations WHERE temperature_fahrenheit IS NOT NULL GROUP BY ALL
),
past AS (SELECT *, lag(actual) OVER (PARTITION BY station ORDER BY year, month, day) AS last_mean FROM daily)
SELECT station, year, month, day, actual, last_mean FROM past WHERE year = 2014 AND last_mean IS NOT NULL
"""


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_forecasts_beat_the_latest_mean(spark, size, request):
    base = request.getfixturevalue(size)
    rows = forecast.daily_temperature_forecast(spark, base).collect()
    want = {r[:4]: r[4:] for r in duck(base).sql(KNOWN).fetchall()}
    got = {tuple(r)[:4]: tuple(r)[4:6] for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert all(r.forecast is not None for r in rows)
    if len(rows) >= 1000:
        assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.9 * sum(abs(r.last_mean - r.actual) for r in rows)


def test_later_readings_change_no_forecast(spark, sf001):
    day = ["year", "month", "day"]
    values = stats.indicator_values(tables.observations(spark, sf001), "temperature_fahrenheit", keys=("station", *day))
    daily = values.groupBy("station", *day).agg(F.avg("value").alias("mean"))
    late = (F.col("year") == 2014) & (F.col("month") >= 6)
    changed = daily.withColumn("mean", F.when(late, F.col("mean") + 25).otherwise(F.col("mean")))
    first = [
        {(r.station, r.month, r.day): r.forecast for r in forecast.forecast_days(d, 2014).where("month < 6").collect()} for d in (daily, changed)
    ]
    assert first[0] and first[0] == pytest.approx(first[1])


def test_stations_without_earlier_years(spark):
    rows = [("A", 2014, 1, 1, 20.0), ("A", 2014, 1, 3, 24.0), ("B", 2014, 2, 1, 30.0)]
    found = forecast.forecast_days(spark.createDataFrame(rows, "station string, year int, month int, day int, mean double"), 2014).collect()
    assert [(r.station, r.day, r.actual, r.last_mean, r.forecast) for r in found] == [("A", 3, 24.0, 20.0, 20.0)]
