"""Approximate answers within their stated error, and the climate clustering's consistency."""

import math

import pytest

from compare import duck
from wxspark.plans import archive, climate, maps, reports


def _rank_ok(values, picked, q):
    """``picked`` is a value whose 1-based rank is within 0.01 n + 1 of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, target - (0.01 * n + 1)), min(n, target + (0.01 * n + 1))
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(lo <= r <= hi for r in ranks)


def test_monthly_quantiles_are_values_of_the_right_rank(spark, sf001):
    con = duck(sf001)
    groups = {}
    for s, y, m, v in con.sql(
        "SELECT station, year, month, CAST(temperature_fahrenheit AS DOUBLE) FROM observations "
        "WHERE temperature_fahrenheit IS NOT NULL"
    ).fetchall():
        groups.setdefault((s, y, m), []).append(v)
    got = reports.approx_monthly_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["station"], r["year"], r["month"])]
        assert r["n"] == len(vals)
        assert r["p10"] <= r["p50"] <= r["p90"]
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, r[col], q)


def test_hourly_median_is_a_blended_value_of_the_right_rank(spark, sf001):
    hours = {}
    for r in maps.hourly_snapshot_all(spark, sf001).collect():
        hours.setdefault((r["year"], r["month"], r["day"], r["hour"]), []).append(r["value"])
    got = maps.approx_hourly_median(spark, sf001).collect()
    assert len(got) == len(hours)
    for r in got:
        vals = hours[(r["year"], r["month"], r["day"], r["hour"])]
        assert r["stations"] == len(vals)
        assert _rank_ok(vals, r["median"], 0.5)


def test_daily_station_count_is_exact(spark, sf001):
    exact = {
        (y, m, d): (s, n)
        for y, m, d, s, n in duck(sf001)
        .sql("SELECT year, month, day, count(DISTINCT station), count(*) FROM observations GROUP BY ALL")
        .fetchall()
    }
    got = archive.approx_daily_station_count(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        s, n = exact[(r["year"], r["month"], r["day"])]
        assert r["reports"] == n
        assert r["stations"] == s


@pytest.fixture(scope="module")
def period(spark, sf001):
    from wxspark.sources import tables

    return climate.cluster_period(spark, tables.observations(spark, sf001))


def test_cluster_tables_agree(spark, period):
    curve = {r["k"]: r for r in period.curve.collect()}
    assert sum(r["is_knee"] for r in curve.values()) == 1
    assert curve[period.knee]["is_knee"]
    labels = period.labels.collect()
    assert len({r["cluster"] for r in labels}) == period.knee
    prof = climate.profile(period.labels).collect()
    assert sum(r["cost"] for r in prof) == pytest.approx(curve[period.knee]["cost"], rel=1e-9)
    order = [(r["centroid_temperature"], r["centroid_dew_point"]) for r in sorted(prof, key=lambda r: r["cluster"])]
    assert order == sorted(order)
    for r in labels:
        d = [(r["temperature"] - a) ** 2 + (r["dew_point"] - b) ** 2 for a, b in order]
        assert d[r["cluster"]] <= min(d) + 1e-9


def test_k_equal_one_cost_is_exact(spark, period):
    pts = period.points.collect()
    mt = sum(p["temperature"] for p in pts) / len(pts)
    md = sum(p["dew_point"] for p in pts) / len(pts)
    exact = sum((p["temperature"] - mt) ** 2 + (p["dew_point"] - md) ** 2 for p in pts)
    assert period.fits[1].cost == pytest.approx(exact, rel=1e-9)


def test_clustering_by_year_is_valid_per_year(spark, sf001):
    rows = climate.cluster_stations_by_year(spark, sf001).collect()
    years = {}
    for r in rows:
        years.setdefault(r["year"], []).append(r)
    assert years
    for y, pts in years.items():
        k = pts[0]["k"]
        assert {p["k"] for p in pts} == {k}
        clusters = {}
        for p in pts:
            clusters.setdefault(p["cluster"], []).append((p["temperature"], p["dew_point"]))
        assert sorted(clusters) == list(range(k))
        cents = [tuple(sum(v) / len(v) for v in zip(*clusters[c])) for c in range(k)]
        assert cents == sorted(cents)
        for p in pts:
            d = [(p["temperature"] - a) ** 2 + (p["dew_point"] - b) ** 2 for a, b in cents]
            assert d[p["cluster"]] <= min(d) + 1e-6
