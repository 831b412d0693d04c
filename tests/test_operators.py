"""Operators on small rows built here, with answers worked out by hand or by brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxspark.functions.geo import mercator_x, mercator_y
from wxspark.operators import clustering, knee, seasonal, stats
from wxspark.operators.dedupe import last_per_station_day, last_per_station_minute
from wxspark.schema import OBSERVATION_SCHEMA, check_indicator

COLS = [f.name for f in OBSERVATION_SCHEMA.fields]


def obs_rows(spark, rows):
    """Observation rows from dicts; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def row(seq, station, y, m, d, h=0, mi=0, lon=24.0, lat=60.0, **vals):
    return dict(ingest_seq=seq, station=station, year=y, month=m, day=d, hour=h, minute=mi,
                longitude=lon, latitude=lat, **vals)


# ---- keyed de-duplication ------------------------------------------------------


def test_last_per_station_day_keeps_whole_last_row(spark):
    df = obs_rows(spark, [
        row(1, "AAAA", 2010, 1, 1, 0, 20, temperature_fahrenheit=10.0),
        row(2, "AAAA", 2010, 1, 1, 23, 50, temperature_fahrenheit=None),
        row(3, "AAAA", 2010, 1, 2, 12, 20, temperature_fahrenheit=20.0),
        row(4, "AAAA", 2010, 1, 2, 6, 20, temperature_fahrenheit=0.0),
        row(5, None, 2010, 1, 5, 0, 20, temperature_fahrenheit=50.0),
    ])
    got = {r["ingest_seq"]: r for r in last_per_station_day(df).collect()}
    # A later NULL replaces an earlier value; the last loaded wins over the later clock time.
    assert set(got) == {2, 4}
    assert got[2]["temperature_fahrenheit"] is None


def test_station_minute_key_loses_only_repeats(spark):
    df = obs_rows(spark, [
        row(1, "AAAA", 2010, 1, 1, 0, 20, temperature_fahrenheit=10.0),
        row(2, "BBBB", 2010, 1, 1, 0, 20, temperature_fahrenheit=30.0),
        row(3, "AAAA", 2010, 1, 1, 0, 20, temperature_fahrenheit=11.0),
    ])
    got = sorted((r["station"], r["ingest_seq"]) for r in last_per_station_minute(df).collect())
    assert got == [("AAAA", 3), ("BBBB", 2)]


# ---- statistics ------------------------------------------------------------------


def test_monthly_and_quarterly_statistics(spark):
    vals = [(2010, 1, 1, 10.0), (2010, 1, 2, 20.0), (2010, 1, 3, 30.0), (2010, 2, 1, 0.0),
            (2010, 2, 2, None), (2010, 4, 1, 40.0), (2011, 1, 1, 5.0)]
    df = obs_rows(spark, [row(i, "AAAA", y, m, d, temperature_fahrenheit=v) for i, (y, m, d, v) in enumerate(vals)])
    values = stats.indicator_values(df, "temperature_fahrenheit")
    monthly = {(r["year"], r["month"]): r for r in stats.monthly_stats(values).collect()}
    assert monthly[(2010, 1)]["n"] == 3
    assert monthly[(2010, 1)]["std"] == pytest.approx(8.164966, abs=1e-6)
    assert monthly[(2010, 2)]["n"] == 1 and monthly[(2010, 2)]["std"] == 0.0
    q = {(r["year"], r["quarter"]): r for r in stats.with_bands(stats.quarterly_stats(values)).collect()}
    first = q[(2010, 1)]
    assert (first["n"], first["mean"], first["min"], first["max"]) == (4, 15.0, 0.0, 30.0)
    assert first["std"] == pytest.approx(11.180340, abs=1e-6)
    assert first["whisker_low"] == pytest.approx(15.0) and first["whisker_high"] == pytest.approx(15.0)
    means = values.groupBy("station", "year", "month").agg(F.avg("value").alias("mean"))
    matrix = {(r["month"], r["year"]): (r["value"], r["filled"]) for r in stats.month_year_matrix(means).collect()}
    assert matrix == {
        (1, 2010): (20.0, False), (1, 2011): (5.0, False),
        (2, 2010): (0.0, False), (2, 2011): (0.0, True),
        (4, 2010): (40.0, False), (4, 2011): (0.0, True),
    }


def test_unknown_indicator_is_refused():
    with pytest.raises(ValueError):
        check_indicator("station")
    with pytest.raises(ValueError):
        check_indicator("temperature_fahrenheit; DROP")


# ---- decomposition ------------------------------------------------------------------


def _series(spark, values, months=None):
    months = months or list(range(1, len(values) + 1))
    rows = [("AAAA", 2000 + (m - 1) // 12, (m - 1) % 12 + 1, float(v)) for m, v in zip(months, values)]
    return spark.createDataFrame(rows, "station string, year int, month int, mean double")


def test_decomposition_recovers_trend_and_pattern(spark):
    values = [13, 11, 11, 17, 21, 19, 19, 25, 29, 27, 27, 33]
    out = seasonal.decompose(_series(spark, values), period=4).orderBy("year", "month").collect()
    trend = [r["trend"] for r in out]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2:10] == pytest.approx([14, 16, 18, 20, 22, 24, 26, 28])
    assert [r["seasonal"] for r in out] == pytest.approx([3, -1, -3, 1] * 3)
    assert all(abs(r["residual"]) < 1e-9 for r in out if r["trend"] is not None)


def test_decomposition_skips_gaps_and_needs_two_periods(spark):
    values = [13, 11, 11, 17, 21, 19, 19, 25, 29, 27, 27, 33]
    gapped = seasonal.decompose(_series(spark, values, [1, 2, 5, 6, 7, 9, 13, 14, 15, 20, 21, 30]), period=4)
    assert [r["seasonal"] for r in gapped.orderBy("year", "month").collect()] == pytest.approx([3, -1, -3, 1] * 3)
    short = seasonal.decompose(_series(spark, values[:7]), period=4).collect()
    assert all(r["seasonal"] is None for r in short)


# ---- hourly blend ---------------------------------------------------------------------


# ---- geography --------------------------------------------------------------------------


def test_map_projection_corners(spark):
    df = spark.createDataFrame([(19.08, 59.45), (25.0, 65.0), (31.59, 70.09)], "lon double, lat double")
    got = df.select(mercator_x("lon").alias("x"), mercator_y("lat").alias("y")).collect()
    assert (got[0]["x"], got[0]["y"]) == pytest.approx((0.0, 0.0), abs=1e-6)
    assert (got[1]["x"], got[1]["y"]) == pytest.approx((658273.66, 1328591.12), abs=0.01)
    assert (got[2]["x"], got[2]["y"]) == pytest.approx((1391047.88, 2816623.91), abs=0.01)


CATALOG = "station string, longitude double, latitude double, list_pos int"


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


# ---- knee ------------------------------------------------------------------------------------


def knee_by_hand(y):
    """The knee rule written out directly, for comparison."""
    K = len(y)
    if K <= 2 or max(y) == min(y):
        return 1
    c = [1, -8, 28, -56, 70, -56, 28, -8, 1]
    if K == 9:
        cy = sum(a * b for a, b in zip(c, y))
        y = [v - a * cy / 12870 for v, a in zip(y, c)]
    lo, hi = min(y), max(y)
    d = [1 - (v - lo) / (hi - lo) - i / (K - 1) for i, v in enumerate(y)]
    cands = [i for i in range(1, K - 1) if d[i] > d[i - 1] and d[i] > d[i + 1]]
    for j, c0 in enumerate(cands):
        nxt = cands[j + 1] if j + 1 < len(cands) else K
        if any(d[i] < d[c0] - 1 / (K - 1) for i in range(c0 + 1, nxt)):
            return c0 + 1
    return max(range(K), key=lambda i: (d[i], -i)) + 1


def test_knee_matches_the_rule_on_many_curves(spark):
    rnd = random.Random(3)
    curves = {}
    for cid in range(200):
        K = rnd.choice([1, 2, 3, 5, 8, 9, 9, 9])
        y, v = [], rnd.uniform(100, 1000)
        for _ in range(K):
            y.append(v)
            v = v * rnd.uniform(0.05, 1.0)
        curves[cid] = y
    curves[999] = [5.0] * 9
    rows = [(cid, k + 1, float(v)) for cid, ys in curves.items() for k, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "cid int, k int, cost double")
    got = {r["cid"]: r["knee"] for r in knee.knees(df, ["cid"]).collect()}
    assert got == {cid: knee_by_hand(ys) for cid, ys in curves.items()}


# ---- clustering --------------------------------------------------------------------------------


def _points(spark, feats):
    rows = [(f"S{i:02d}", 60.0 + i, 20.0 + i, float(t), float(d)) for i, (t, d) in enumerate(feats)]
    return spark.createDataFrame(rows, "station string, latitude double, longitude double, temperature double, dew_point double")


def test_planted_groups_come_out_as_clusters(spark):
    centres = [(20, 10), (60, 10), (60, 50)]
    feats = [(cx + dx, cy + dy) for cx, cy in centres for dx, dy in [(-1, -1), (-1, 1), (1, -1), (1, 1)]]
    pts = _points(spark, feats)
    fits = clustering.sweep(pts, seed=1)
    assert fits[1].cost == pytest.approx(8557.333, abs=1e-3)
    assert fits[2].cost == pytest.approx(3224.0, abs=1e-6)
    assert fits[3].cost == pytest.approx(24.0, abs=1e-6)
    curve = clustering.curve_frame(spark, {(): fits})
    assert knee.knees(curve).collect()[0]["knee"] == 3
    labels = {r["station"]: r["cluster"] for r in fits[3].labelled.collect()}
    assert [labels[f"S{i:02d}"] for i in range(12)] == [0] * 4 + [1] * 4 + [2] * 4


def test_every_fit_is_a_valid_clustering(spark):
    rnd = random.Random(11)
    feats = [(rnd.uniform(0, 60), rnd.uniform(-10, 40)) for _ in range(25)] + [(5.0, 5.0)] * 3
    pts = _points(spark, feats)
    for k, fit in clustering.sweep(pts, seed=2).items():
        rows = fit.labelled.collect()
        assert len({r["cluster"] for r in rows}) == k
        cost = 0.0
        for c, (ct, cd) in enumerate(fit.centroids):
            members = [r for r in rows if r["cluster"] == c]
            assert ct == pytest.approx(sum(r["temperature"] for r in members) / len(members))
            assert cd == pytest.approx(sum(r["dew_point"] for r in members) / len(members))
        for r in rows:
            dist = [(r["temperature"] - a) ** 2 + (r["dew_point"] - b) ** 2 for a, b in fit.centroids]
            assert dist[r["cluster"]] <= min(dist) + 1e-9
            cost += dist[r["cluster"]]
        assert fit.cost == pytest.approx(cost)
        assert [c for c in fit.centroids] == sorted(fit.centroids)


def test_sweep_is_capped_by_distinct_points(spark):
    assert clustering.sweep(_points(spark, [(1, 1)] * 4)).keys() == {1}
    assert clustering.sweep(_points(spark, [(1, 1), (2, 2), (2, 2)])).keys() == {1, 2}
    empty = spark.createDataFrame([], T.StructType(_points(spark, [(1, 1)]).schema.fields))
    assert clustering.sweep(empty) == {}


def test_means_round_half_to_even(spark):
    rows = [row(i, "AAAA", 2012, 1, 1, i, 0, temperature_fahrenheit=t, dew_point_temperature=1.0, feel=1.0)
            for i, t in enumerate([30.2, 30.3])]
    pts = clustering.climate_points(obs_rows(spark, rows), (2010, 2014)).collect()
    assert pts[0]["temperature"] == pytest.approx(30.2)
