"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree (for instance domain, language, source). A token budget
flows down it: each node splits what it gets among its children by weight. A
child that cannot fill its share takes what it has, and its siblings share the
rest by their weights; only what a whole subtree lacks goes back to the
subtree's own siblings. Each leaf then takes a prefix of its documents in a
seeded random order, which starts anew in each epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wxspark.llm.tables import checkpoint

#: Slices of a leaf's random order; only the slice where its budget ends is sorted.
SLICES = 4096

#: A plan of up to so many leaves (under 100 bytes each) is sent to every task.
LEAVES_SENT = 200_000


def _split(nodes: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Adds ``granted`` to the children ``nodes`` (``weight``, ``supply``, and the ``budget`` of their parent).

    Children are taken by supply for each unit of weight. While the next one
    can't fill its share of what is left, it gives all it has; the first that
    can, and all after it, share the rest by weight, at the first one's rate,
    which is the highest of theirs.
    """
    ratio = F.col("supply") / F.col("weight")
    family = Window.partitionBy(*(parent or [F.lit(0)]))
    order = family.orderBy(ratio, level)
    upto, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("supply").over(upto), F.lit(0.0))) / F.sum("weight").over(rest)
    rated = nodes.withColumn("ratio", ratio).withColumn("rate", rate)
    shared = F.max(F.when(F.col("ratio") > F.col("rate"), F.col("rate"))).over(family)
    return rated.withColumn("granted", F.when(F.col("ratio") <= F.col("rate"), F.col("supply")).otherwise(shared * F.col("weight"))).drop(
        "ratio", "rate"
    )


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """``leaves`` (level columns and ``supply``, one row per leaf) with ``budget``, the tokens granted to each.

    ``weights`` maps a level to the weights (above 0) of its values; values
    that it doesn't name weigh 1. A ``total`` over the whole supply grants
    everything.
    """
    nodes = leaves.withColumn("budget", F.least(F.lit(float(total)), F.sum("supply").over(Window.partitionBy(F.lit(0)))))
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        children = nodes.groupBy(*path).agg(F.sum("supply").alias("supply"), F.first("budget").alias("budget"))
        granted = _split(children.withColumn("weight", weight), path[:-1], level).select(*[F.col(c).alias(f"_m_{c}") for c in path], "granted")
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in path])
        nodes = nodes.drop("budget").join(granted, same).select(*leaves.columns, F.col("granted").alias("budget"))
    return nodes


def mix(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    share: float,
    size: Column,
    id_col: str = "doc_id",
    max_epochs: int = 1,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with ``epochs``, how often each is used (1 or more).

    ``share`` of the corpus's tokens is the budget; ``size`` gives a row's
    tokens; a leaf can be read ``max_epochs`` times at most. The row in which
    a leaf's budget ends is still taken. Null levels form leaves of their own,
    a null size counts as 0, and a leaf without any tokens is taken whole. A
    column ``epochs`` of ``docs`` is replaced.
    """
    columns = [c for c in docs.columns if c != "epochs"]
    sized = docs.select(*columns, F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long").alias("_m_size"))
    supply = checkpoint(sized.groupBy(*levels).agg(F.sum("_m_size").cast("double").alias("tokens")), "mix-supply")
    all_tokens = supply.agg(F.sum("tokens")).first()[0] or 0.0
    offered = supply.select(*levels, (F.col("tokens") * max_epochs).alias("supply"))
    plan = budgets(offered, levels, weights, share * all_tokens)
    tokens = F.col("supply") / max_epochs
    plan = plan.select(
        *[F.col(c).alias(f"_m_{c}") for c in levels],
        F.when(tokens > 0, F.floor(F.try_divide(F.col("budget"), tokens))).otherwise(1).cast("int").alias("_m_full"),
        F.when(tokens > 0, F.col("budget") - tokens * F.floor(F.try_divide(F.col("budget"), tokens))).otherwise(0.0).alias("_m_rest"),
    )
    placed = _place(sized, checkpoint(plan, "mix-plan"), levels, id_col, seed)

    # Where in its random order does each leaf's last epoch end? Sums over slices tell the slice.
    slices = placed.where("_m_rest > 0").groupBy(*[f"_m_{c}" for c in levels], "_m_full", "_m_rest", "_m_slice").agg(F.sum("_m_size").alias("n"))
    leaf = [f"_m_{c}" for c in levels]
    before = F.sum("n").over(Window.partitionBy(*leaf).orderBy("_m_slice")) - F.col("n")
    cuts = (
        slices.withColumn("before", before)
        .where("before < _m_rest and before + n >= _m_rest")
        .groupBy(*leaf)
        .agg(F.min(F.struct("_m_slice", "before")).alias("cut"))
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_c{c}")) for c in leaf])
    cut_plan = (
        plan.join(cuts.select(*[F.col(c).alias(f"_c{c}") for c in leaf], "cut"), same, "left")
        .select(*leaf, "_m_full", (F.col("_m_rest") - F.coalesce("cut.before", F.lit(0))).alias("_m_rest"), F.coalesce("cut._m_slice", F.lit(-1)).alias("_m_cut"))
    )
    final = _place(sized, checkpoint(cut_plan, "mix-cuts"), levels, id_col, seed)
    whole = final.where("_m_slice != _m_cut").withColumn("epochs", F.col("_m_full") + F.when(F.col("_m_slice") < F.col("_m_cut"), 1).otherwise(0))
    order = Window.partitionBy(*leaf).orderBy("_m_order", "_m_size").rowsBetween(Window.unboundedPreceding, -1)
    ending = final.where("_m_slice = _m_cut").withColumn("epochs", F.col("_m_full") + F.when(F.coalesce(F.sum("_m_size").over(order), F.lit(0)) < F.col("_m_rest"), 1).otherwise(0))
    return whole.unionByName(ending).where("epochs > 0").select(*columns, "epochs")


def _place(sized: DataFrame, plan: DataFrame, levels: list[str], id_col: str, seed: int) -> DataFrame:
    """Rows with their leaf's plan, their place in the last epoch's random order and the slice of it.

    The plan has a row for each leaf. Up to ``LEAVES_SENT`` rows are sent to
    every task; a larger plan is joined by a shuffle.
    """
    if plan.count() <= LEAVES_SENT:
        plan = F.broadcast(plan)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in levels])
    order = F.xxhash64(F.lit(seed), "_m_full", F.col(id_col))
    return sized.join(plan, same).withColumn("_m_order", order).withColumn("_m_slice", F.pmod("_m_order", F.lit(SLICES)).cast("int")).withColumn(
        "_m_order", F.xxhash64(F.lit(seed + 1), "_m_order")
    )
