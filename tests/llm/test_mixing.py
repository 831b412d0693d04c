"""Budgets over small source trees, and the rows that leaves take."""

import pytest
from pyspark.sql import functions as F

from wxspark.llm import mixing


def budgets(spark, leaves, weights, total):
    frame = spark.createDataFrame(leaves, "domain string, source string, supply double")
    return {(r.domain, r.source): r.budget for r in mixing.budgets(frame, ["domain", "source"], weights, total).collect()}


def test_weights_are_met_where_supply_allows(spark):
    got = budgets(spark, [("a", "x", 100.0), ("a", "y", 100.0), ("b", "z", 100.0)], {"domain": {"a": 3.0}}, 80)
    assert got == pytest.approx({("a", "x"): 30, ("a", "y"): 30, ("b", "z"): 20})


def test_siblings_share_a_shortage_before_ancestors(spark):
    leaves = [("a", "x", 5.0), ("a", "y", 100.0), ("b", "z", 100.0), (None, None, 1.0)]
    got = budgets(spark, leaves, {}, 91)
    assert got == pytest.approx({("a", "x"): 5, ("a", "y"): 40, ("b", "z"): 45, (None, None): 1})


def test_shortage_of_a_subtree_goes_to_its_siblings(spark):
    got = budgets(spark, [("a", "x", 5.0), ("a", "y", 5.0), ("b", "z", 100.0)], {}, 60)
    assert got == pytest.approx({("a", "x"): 5, ("a", "y"): 5, ("b", "z"): 50})
    assert sum(budgets(spark, [("a", "x", 5.0), ("b", "z", 9.0)], {}, 60).values()) == 14


def docs(spark, n):
    return spark.range(n).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.col("id") % 11).alias("size"),
        F.lit("x").alias("epochs"),
    )


def test_leaves_take_their_budget_and_runs_repeat(spark):
    frame = docs(spark, 20_000)
    out = mixing.mix(frame, ["source"], {"source": {"hot": 2.0}}, 0.4, F.col("size"))
    taken = {r.source: r.t for r in out.groupBy("source").agg(F.sum(F.col("size") * F.col("epochs")).alias("t")).collect()}
    total = 0.4 * frame.agg(F.sum("size")).first()[0]
    for source, tokens in taken.items():
        share = total * (2 if source == "hot" else 1) / 9
        assert share <= tokens <= share + 11
    again = mixing.mix(frame, ["source"], {"source": {"hot": 2.0}}, 0.4, F.col("size"))
    assert {r.doc_id for r in again.collect()} == {r.doc_id for r in out.collect()}
    assert out.count() == out.select("doc_id").distinct().count()


def test_small_leaves_are_read_again(spark):
    frame = docs(spark, 2_000)
    out = mixing.mix(frame, ["source"], {"source": {"s1": 50.0}}, 0.5, F.col("size"), max_epochs=3)
    s1 = {r.epochs for r in out.where("source = 's1'").collect()}
    assert s1 == {3}
    assert out.where("epochs > 3").count() == 0


def test_whole_budget_nulls_and_empty_table(spark):
    rows = [(1, "a", None), (1, "a", None), (None, None, 4), (3, "b", 5), (4, "z", None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size int")
    assert mixing.mix(frame, ["source"], {}, 1.0, F.col("size")).count() == 5
    assert mixing.mix(frame.limit(0), ["source"], {}, 1.0, F.col("size")).count() == 0
