"""Jobs over the whole network against SQL over all pairs."""

import pytest
from compare import assert_same, duck

from wxspark.operators import gaps
from wxspark.operators.components import connected
from wxspark.plans import network, network_sql

CASES = {
    "gap_filled_monthly_series": (network.gap_filled_monthly_series, network_sql.GAP_FILLED_MONTHLY_SERIES_SQL, ["station", "year", "month"]),
    "monthly_temperature_grid": (
        network.monthly_temperature_grid,
        network_sql.MONTHLY_TEMPERATURE_GRID_SQL,
        ["longitude", "latitude", "year", "month"],
    ),
    "storm_events": (network.storm_events, network_sql.STORM_EVENTS_SQL, ["started", "first_station"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_over_all_pairs(spark, sf001, name):
    job, sql, key = CASES[name]
    assert assert_same(job(spark, sf001), duck(sf001), sql, key) > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql, key = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql, key)


def test_gaps_look_beyond_the_first_neighbours(spark, sf0001, monkeypatch):
    monkeypatch.setattr(gaps, "RANKED", 2)
    job, sql, key = CASES["gap_filled_monthly_series"]
    assert_same(job(spark, sf0001), duck(sf0001), sql, key)


def test_components_of_chains_and_single_nodes(spark):
    links = [(i, i + 1) for i in range(40) if i != 20] + [(50, 45), (45, 50)]
    nodes = spark.createDataFrame([(i,) for i in range(52)], "node int")
    found = {r.node: r.component for r in connected(nodes, spark.createDataFrame(links, "a int, b int")).collect()}
    want = {i: i for i in range(52)} | {i: 0 for i in range(21)} | {i: 21 for i in range(21, 41)} | {50: 45}
    assert found == want
